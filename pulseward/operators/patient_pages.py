"""Serve a table of per-patient requests (``schemas.PATIENT_REQUESTS``) in a single query plan.

A range join would pair every request for a high-volume patient with that patient's entire history.
Instead, entries are numbered on a timeline, and both bounds of each requested period are inserted as
probe rows. The running counts at the probes give the page offset and the number of entries in the
period, so a request's cost depends only on the entries on its page.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulseward.functions.sql import literal, struct
from pulseward.functions.times import Period
from pulseward.operators.points import deduplicate_scores, filter_finite_points
from pulseward.operators.timeline import Timeline, running_sum
from pulseward.relational import aggregate, derive, project, salted_join, union_by_name
from pulseward.sources.scratch import materialize, materialize_if_large
from pulseward.vocabulary import PARAMETERS, TERM_COLUMNS, VITAL_COLUMNS, VITALS

# The tables passed to :func:`answer` after the requests.
SOURCE_TABLES = ("vital_points", "mews_points", "alert_events")
# Default and maximum page size per section.
PAGE_SIZES = {
    "vitals": (1_000, 10_000),
    "mews": (1_000, 10_000),
    "alerts": (100, 1_000),
}

# Requests with the same key read the same list of entries. ``choice`` filters by vital signs or severity.
_LIST_KEY = ("patient_id", "section", "choice")
_ALERT_COLUMNS = ("alert_id", "alert_type", "severity", "mews_score", "description")
_ENTRY_COLUMNS = (
    *VITAL_COLUMNS,
    "total_score",
    "risk_level",
    *TERM_COLUMNS,
    *_ALERT_COLUMNS,
)
# An entry's position is its timestamp in microseconds times this sign, so the timestamp needn't be shuffled.
_SORT_DIRECTION = "IF(section = 'vitals', 1, -1)"
# Pages join to entries in blocks of this size. Small blocks spread a frequently requested list across tasks.
_BLOCK_SIZE = 16


def answer(
    requests: DataFrame,
    vital_points: DataFrame,
    mews_points: DataFrame,
    alerts: DataFrame,
    default_period: Period,
) -> DataFrame:
    """Return one page each of vitals (oldest first), scores and alerts (newest first) per request.

    Missing period bounds fall back to ``default_period``. ``total_entries`` is a section's count before the limit.
    An empty page yields one row with ``entry_no`` 0. So does a page above the maximum size, with a null total.
    """
    sections_df = _explode_sections(requests, default_period)
    probes_df = project(
        sections_df,
        *_LIST_KEY,
        "request_id",
        "page_size",
        "posexplode(array(low, high)) AS (side, position)",
    )
    probes_df = derive(
        probes_df, tie_breaker="concat(request_id, '/', side)", is_entry="0"
    ).drop("side")
    entries_df = derive(
        _get_requested_entries(sections_df, vital_points, mews_points, alerts),
        is_entry="1",
    )
    timeline = Timeline.of(
        materialize(union_by_name(probes_df, entries_df), "entries"),
        _LIST_KEY,
        ["position", "is_entry", "tie_breaker"],
    )
    numbered_df = materialize(
        timeline.scan(number=running_sum("is_entry")).result(), "numbered"
    )

    pages_df = aggregate(
        numbered_df.where("is_entry = 0"),
        [*_LIST_KEY, "request_id", "page_size"],
        skipped="min(number)",
        total_entries="IF(page_size IS NULL, NULL, max(number) - min(number))",
    )
    return project(
        _join_page_entries(pages_df, numbered_df.where("is_entry = 1")),
        "request_id",
        "section",
        "int(coalesce(number - skipped, 0)) AS entry_no",
        "patient_id",
        "total_entries",
        f"timestamp_micros({_SORT_DIRECTION} * position) AS ts",
        *_ENTRY_COLUMNS,
    )


def _join_page_entries(pages_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Left join each page to its entries, starting after the ``skipped`` offset. An empty page keeps one row."""
    blocks_expr = (
        f"sequence(skipped div {_BLOCK_SIZE}, (last_shown - 1) div {_BLOCK_SIZE})"
    )
    page_blocks_df = derive(
        pages_df, last_shown="skipped + coalesce(least(total_entries, page_size), 0)"
    )
    page_blocks_df = derive(
        page_blocks_df,
        block=f"explode_outer(IF(last_shown > skipped, {blocks_expr}, NULL))",
    )
    aliased_entries_df = project(
        entries_df,
        "number",
        "position",
        *_ENTRY_COLUMNS,
        **{f"_{name}": name for name in _LIST_KEY},
    )
    join_conditions = [
        *(f"{name} = _{name}" for name in _LIST_KEY),
        f"block = (number - 1) div {_BLOCK_SIZE}",
    ]
    return page_blocks_df.join(
        aliased_entries_df,
        expr(
            " AND ".join([*join_conditions, "number > skipped", "number <= last_shown"])
        ),
        "left",
    )


def _explode_sections(requests: DataFrame, default_period: Period) -> DataFrame:
    """Return one row per request and section, with its position range from ``low`` to ``high`` (exclusive)."""
    is_requested = (
        "array_contains(parameters, name) OR coalesce(array_size(parameters), 0) = 0"
    )
    choice_exprs = {
        "vitals": f"array_join(filter(array{PARAMETERS}, name -> {is_requested}), ',')",
        "mews": "''",
        "alerts": "coalesce(severity, '')",
    }
    section_structs = (
        struct(
            section=literal(section),
            choice=choice_exprs[section],
            page_size=f"IF(page_size > {max_size}, NULL, coalesce(page_size, {default_size}))",
            low="since" if section == "vitals" else "1 - until",
            high="until" if section == "vitals" else "1 - since",
        )
        for section, (default_size, max_size) in PAGE_SIZES.items()
    )
    periods_df = derive(
        requests,
        since=f"unix_micros(coalesce(start_ts, {literal(default_period.start)}))",
        until=f"greatest(unix_micros(coalesce(end_ts, {literal(default_period.end)})), since)",
    )
    return project(
        periods_df,
        "request_id",
        "patient_id",
        f"inline(array({', '.join(section_structs)}))",
    )


def _get_requested_entries(
    sections_df: DataFrame,
    vital_points: DataFrame,
    mews_points: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Return the entries of every requested list, with their sort ``position``."""
    pivot_exprs = {
        v.column: f"max_by(value, write_id) FILTER (WHERE parameter = '{v.parameter}')"
        for v in VITALS
    }
    entries_by_section = {
        "vitals": aggregate(
            filter_finite_points(vital_points, PARAMETERS),
            ["patient_id", "ts"],
            **pivot_exprs,
        ),
        "mews": derive(
            deduplicate_scores(mews_points),
            **{column: f"coalesce({column}, 0)" for column in TERM_COLUMNS},
        ),
        "alerts": alerts.select("patient_id", "ts", *_ALERT_COLUMNS).dropDuplicates(
            ["alert_id"]
        ),
    }
    entries_df = union_by_name(
        *(
            derive(df, section=literal(section))
            for section, df in entries_by_section.items()
        )
    )
    # The salted join reads its input twice, so materialize it to avoid repeating the shuffles above.
    entries_df = materialize_if_large(
        derive(entries_df, position=f"{_SORT_DIRECTION} * unix_micros(ts)").drop("ts"),
        "known",
    )
    requested_ranges_df = aggregate(
        sections_df,
        _LIST_KEY[:2],
        choices="collect_set(choice)",
        low="min(low)",
        high="max(high)",
    )
    joined_df = salted_join(entries_df, requested_ranges_df, _LIST_KEY[:2])
    exploded_df = derive(
        joined_df.where("position >= low AND position < high"),
        choice="explode(choices)",
    )
    masked_df = derive(
        exploded_df,
        **{
            v.column: f"IF(find_in_set('{v.parameter}', choice) > 0, {v.column}, NULL)"
            for v in VITALS
        },
    )
    matches_choice = f"IF(section = 'vitals', coalesce({', '.join(VITAL_COLUMNS)}) IS NOT NULL, choice IN ('', severity))"
    return project(
        masked_df.where(matches_choice),
        *_LIST_KEY,
        "position",
        "alert_id AS tie_breaker",
        *_ENTRY_COLUMNS,
    )
