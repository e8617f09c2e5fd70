"""Operators for the wide tables: one row per patient and second, with every cell stored as a string.

Files are sorted, which keeps a patient's rows together and the newest first.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from pulseward import schemas
from pulseward.functions.clinical import classify_risk_level
from pulseward.functions.numbers import (
    format_decimal,
    finite_or_null,
    round_to_tenth,
    parse_decimal,
)
from pulseward.functions.row_keys import (
    parse_key_patient_id,
    parse_key_timestamp,
    row_key,
)
from pulseward.functions.sql import last_non_null, literal, matches
from pulseward.functions.times import SECOND, floor_timestamp, format_iso_timestamp
from pulseward.operators.documents import snapshot_map_expr
from pulseward.operators.paging import top_n_per_key
from pulseward.operators.timeline import Timeline, running_sum
from pulseward.relational import aggregate, derive, with_expensive_column, project
from pulseward.vocabulary import SCORE_TERMS, VITAL_COLUMNS

# For each cell of a row, the version of the write that set it. A row from a single write stores just one version.
WRITE_VERSIONS_COLUMN = "_written"
WRITE_VERSIONS_TYPE = "array<struct<ts timestamp, id string>>"

SCORE_DECODE_EXPRS = {
    "total_score": f"IF({matches('m_total_score', '[0-9]{1,9}')}, try_cast(m_total_score AS int), NULL)",
    "risk_level": "m_risk_level",
}
VALUE_DECODE_EXPRS = {column: parse_decimal(f"v_{column}") for column in VITAL_COLUMNS}


def with_row_key(df: DataFrame, ts_column: str) -> DataFrame:
    """Add the target ``row_key`` of each write, unless the column already exists."""
    return (
        df
        if "row_key" in df.columns
        else derive(df, row_key=row_key("patient_id", ts_column))
    )


def written_at(cell: str, cells: Sequence[str]) -> str:
    """Build an expression for the version in :data:`WRITE_VERSIONS_COLUMN` of one of a table's ``cells``."""
    single_version_expr = f"IF({cell} IS NULL, NULL, get({WRITE_VERSIONS_COLUMN}, 0))"
    return f"IF(size({WRITE_VERSIONS_COLUMN}) = 1, {single_version_expr}, get({WRITE_VERSIONS_COLUMN}, {cells.index(cell)}))"


def vitals_cells(
    scored: DataFrame,
    later: str = "message_id",
    *,
    versioned: bool = False,
    key: Sequence[str] = ("row_key",),
) -> DataFrame:
    """Aggregate scored snapshots into wide-table cells, one row per key. Unwritten cells are null.

    Every snapshot writes its score; one with readings also writes the value and detail cells. Within a
    second each cell is last-write-wins, ordered by ``event_ts`` with ``later`` as the tiebreaker. ``versioned``
    adds those versions as :data:`WRITE_VERSIONS_COLUMN`, so that loads can be merged in any order. ``key``
    can include columns derived from the row key, such as a store's layout columns.
    """
    version_expr = f"struct(event_ts, {later})"
    has_readings = f"coalesce({', '.join(VITAL_COLUMNS)}) IS NOT NULL"
    score_columns = {"total_score": "total_score"} | {
        term.vital.column: term.column for term in SCORE_TERMS
    }
    score_columns["avpu"] = "avpu_score"
    # The score cells are written together, and so are the details, so each column family has one version.
    write_conditions = {
        f"v_{column}": f"{column} IS NOT NULL" for column in VITAL_COLUMNS
    } | {"m": "true", "d": has_readings}
    version_aggs = {
        f"{cell_group}_at": f"max({version_expr}) FILTER (WHERE {condition})"
        for cell_group, condition in write_conditions.items()
    }
    cell_versions = ", ".join(
        f"{cell if cell in write_conditions else cell[0]}_at"
        for cell in schemas.WIDE_CELLS
    )
    version_aggs["first_at"] = f"min({version_expr})"
    per_second_df = aggregate(
        with_row_key(scored, "event_ts"),
        key,
        row_ts=floor_timestamp("min(event_ts)", SECOND),
        **{column: last_non_null(column, version_expr) for column in VITAL_COLUMNS},
        score=f"max_by(struct({', '.join(score_columns.values())}), {version_expr})",
        device_id=last_non_null(
            f"IF({has_readings}, coalesce(device_id, ''), NULL)", version_expr
        ),
        **(version_aggs if versioned else {}),
    )
    version_columns = (
        {WRITE_VERSIONS_COLUMN: _write_versions_expr("first_at", "m_at", cell_versions)}
        if versioned
        else {}
    )
    cells_df = project(
        per_second_df,
        *key,
        **{f"v_{column}": format_decimal(column) for column in VITAL_COLUMNS},
        **{
            f"m_{cell}": f"string(score.{column})"
            for cell, column in score_columns.items()
        },
        m_risk_level=classify_risk_level("score.total_score"),
        d_device_ids="device_id",
        d_timestamp=f"IF(device_id IS NULL, NULL, {format_iso_timestamp('row_ts')})",
        d_data_quality="IF(device_id IS NULL, NULL, 'good')",
        **version_columns,
    )
    return project(cells_df, *key, *schemas.WIDE_CELLS, *version_columns)


def alert_cells(
    alerts: DataFrame,
    later: str = "alert_id",
    *,
    versioned: bool = False,
    key: Sequence[str] = ("row_key",),
) -> DataFrame:
    """Aggregate alerts into wide-table cells, one row per key, keeping the last non-null value of each cell."""
    cell_exprs = {
        "a_type": "alert_type",
        "a_severity": "severity",
        "a_mews_score": "string(mews_score)",
        "a_risk_level": "risk_level",
        "a_description": "description",
        "a_suggested_action": "coalesce(suggested_action, '')",
        "a_timestamp": format_iso_timestamp("ts"),
        "a_trace_id": "trace_id",
        "a_trigger_param": "trigger_param",
        "a_trigger_value": format_decimal("trigger_value"),
        "a_vital_snapshot": f"IF(vital_snapshot IS NULL, NULL, to_json({snapshot_map_expr()}))",
        "a_alert_id": "alert_id",
    }
    cleaned_df = derive(alerts, trigger_value=finite_or_null("trigger_value"))
    writes_df = project(
        with_row_key(cleaned_df, "ts"),
        *key,
        position=f"struct(ts, {later})",
        **cell_exprs,
    )
    cell_versions = ", ".join(
        f"max(position) FILTER (WHERE {cell} IS NOT NULL)"
        for cell in schemas.ALERT_CELLS
    )
    version_columns = (
        {
            WRITE_VERSIONS_COLUMN: _write_versions_expr(
                "min(position)", "max(position)", cell_versions
            )
        }
        if versioned
        else {}
    )
    return aggregate(
        writes_df,
        key,
        **{cell: last_non_null(cell, "position") for cell in cell_exprs},
        **version_columns,
    )


def with_key_parts(df: DataFrame) -> DataFrame:
    """Parse ``row_ts`` and ``patient_id`` from each row key; both are null if the key is malformed."""
    timestamped_df = with_expensive_column(df, "row_ts", parse_key_timestamp("row_key"))
    return derive(
        timestamped_df,
        patient_id=f"IF(row_ts IS NULL, NULL, {parse_key_patient_id('row_key')})",
    )


def filter_by_patient(df: DataFrame, patient_id: str) -> DataFrame:
    """Return one patient's rows of a wide table. The key prefix filter is pushed down, so the scan skips the others."""
    candidates_df = df.where(f"startswith(row_key, {literal(patient_id + '_')})")
    return (
        with_key_parts(candidates_df)
        .where(f"patient_id = {literal(patient_id)}")
        .select(df.columns)
    )


def get_latest_rows(wide_rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return each patient's latest ``limit`` rows, decoded."""
    latest_df = top_n_per_key(
        with_key_parts(wide_rows).where("row_ts IS NOT NULL"),
        ["patient_id"],
        "row_ts DESC, row_key",
        size=limit,
        row_id="row_key",
        number="recency",
    )
    return project(
        latest_df,
        "row_key",
        "patient_id",
        "recency",
        "row_ts",
        **VALUE_DECODE_EXPRS,
        **SCORE_DECODE_EXPRS,
    )


def get_rows_between(
    wide_rows: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Return the decoded rows with values in a time range. Keys sort in reverse time order, so ``until`` is inclusive."""
    with_values_df = wide_rows.where(
        " OR ".join(f"{cell} IS NOT NULL" for cell in schemas.VALUE_CELLS)
    )
    in_range_df = with_key_parts(with_values_df).where(
        f"row_ts > {literal(after)} AND row_ts <= {literal(until)}"
    )
    decoded_df = project(
        in_range_df,
        "row_key",
        "patient_id",
        "row_ts",
        age="-unix_millis(row_ts)",
        **VALUE_DECODE_EXPRS,
    )
    ranked = Timeline.of(decoded_df, ["patient_id"], ["age", "row_key"]).scan(
        recency=running_sum("1")
    )
    return project(
        ranked.rows, "row_key", "patient_id", "recency", "row_ts", *VITAL_COLUMNS
    )


def preview_vitals(wide_rows: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first rows of the vitals table in key order, with values rounded for display."""
    preview_df = project(
        _take_first_rows(wide_rows, limit),
        "row_key",
        "scan_no",
        "key_prefix",
        **VALUE_DECODE_EXPRS,
        **SCORE_DECODE_EXPRS,
    )
    rounded_exprs = {column: round_to_tenth(column) for column in VITAL_COLUMNS}
    return derive(preview_df, **rounded_exprs).select(preview_df.columns)


def preview_alerts(wide_alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first rows of the alert table in key order."""
    return project(
        _take_first_rows(wide_alerts, limit),
        "row_key",
        "scan_no",
        "key_prefix",
        alert_type="a_type",
        severity="a_severity",
        mews_score="try_cast(a_mews_score AS int)",
        description="a_description",
    )


def migrate_keys(wide_rows: DataFrame) -> DataFrame:
    """Rewrite well-formed row keys as padded per-second keys, and merge the rows whose new keys collide.

    Each cell comes from the latest row in which it is non-null; ties go to the smaller old key.
    """
    latest_cell_template = "min_by({0}, struct(-unix_millis(row_ts), row_key)) FILTER (WHERE {0} IS NOT NULL)"
    merged_df = aggregate(
        with_key_parts(wide_rows).where("row_ts IS NOT NULL"),
        ["patient_id", f"{floor_timestamp('row_ts', SECOND)} AS second_ts"],
        merged_rows="count(*)",
        **{cell: latest_cell_template.format(cell) for cell in schemas.WIDE_CELLS},
    )
    return project(
        merged_df,
        f"{row_key('patient_id', 'second_ts')} AS row_key",
        "patient_id",
        "second_ts AS row_ts",
        "merged_rows",
        *schemas.WIDE_CELLS,
    )


def find_malformed_rows(wide_rows: DataFrame) -> DataFrame:
    """Return the rows whose key has no parseable timestamp."""
    return wide_rows.where(f"{parse_key_timestamp('row_key')} IS NULL")


def _write_versions_expr(
    first_version: str, last_version: str, cell_versions: str
) -> str:
    return f"CAST(IF({first_version} = {last_version}, array({last_version}), array({cell_versions})) AS {WRITE_VERSIONS_TYPE})"


def _take_first_rows(df: DataFrame, limit: int) -> DataFrame:
    """Take the first rows by key with a distributed top-k; only those ``limit`` rows are numbered in a single task."""
    top_df = df.orderBy("row_key").limit(limit)
    return derive(
        top_df,
        scan_no="row_number() OVER (ORDER BY row_key)",
        key_prefix="substring_index(row_key, '_', 1)",
    )
