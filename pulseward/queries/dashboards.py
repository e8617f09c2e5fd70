"""Dashboard queries for patient pages, ward overviews and wall displays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.times import Period
from pulseward.operators import boards, history, patient_pages, points
from pulseward.plans import exports
from pulseward.queries import REPORT_TIME
from pulseward.relational import project
from pulseward.sources.scratch import new_scratch_path
from pulseward.sources.tables import read_table, stream_table, table_path
from pulseward.streaming.boards import LiveBoard
from pulseward.vocabulary import HEART_RATE, RISK_LEVELS, SPO2


def _read_point_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "vital_points"), read_table(
        spark, data_dir, "mews_points"
    )


def latest_vitals(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each patient's latest vital signs from the last 24 hours."""
    return history.latest_vitals(
        read_table(spark, data_dir, "vital_points"), Period.before(as_of, hours=24)
    )


def vitals_series(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each patient's first 1,000 heart rate and oxygen saturation entries from the last 24 hours."""
    vital_points = read_table(spark, data_dir, "vital_points")
    return history.vitals_series(
        vital_points, Period.before(as_of, hours=24), (HEART_RATE, SPO2)
    )


def mews_history(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each patient's latest 1,000 MEWS scores from the last 24 hours."""
    return history.get_score_history(
        read_table(spark, data_dir, "mews_points"), Period.before(as_of, hours=24)
    )


def patient_page(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return paginated vitals, scores and alerts for each patient request."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("patient_requests", *patient_pages.SOURCE_TABLES)
    )
    return patient_pages.answer(*tables, Period.before(as_of, hours=24))


def current_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each registered patient's latest vitals from the last ten seconds."""
    patients = read_table(spark, data_dir, "patients")
    vital_points = read_table(spark, data_dir, "vital_points")
    return history.current_snapshot(
        patients, vital_points, Period.before(as_of, seconds=10)
    )


def discover_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return patients with vitals or MEWS scores in the last six hours."""
    return boards.discover_patients(
        *_read_point_tables(spark, data_dir), Period.before(as_of, hours=6)
    )


def risk_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count patients with data in the last two hours by risk level."""
    all_points = points.union_writes(*_read_point_tables(spark, data_dir))
    return boards.count_by_risk_level(
        boards.build_compact_board(all_points, Period.before(as_of, hours=2))
    )


def ward_overview(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    ward_id: str | None = None,
) -> DataFrame:
    """Return bed, score and latest vitals for patients scored in the last two hours, optionally filtered by ward."""
    patients = read_table(spark, data_dir, "patients")
    overview = boards.ward_overview(
        *_read_point_tables(spark, data_dir), patients, Period.before(as_of, hours=2)
    )
    return overview if ward_id is None else overview.where(overview.ward_id == ward_id)


def ward_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count the patients in the ward overview by ward and risk level."""
    return boards.summarize_wards(
        ward_overview(spark, data_dir, as_of), read_table(spark, data_dir, "patients")
    )


def bigscreen_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build the wall display from the last six hours of data."""
    return boards.build_wall_display(
        *_read_point_tables(spark, data_dir), Period.before(as_of, hours=6)
    )


def ward_display_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    total_beds: int = 50,
    ward_id: str | None = None,
) -> DataFrame:
    """Export each ward's wall display and read it back with total, occupied and free bed counts."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("vital_points", "mews_points", "patients")
    )
    displays = exports.export_ward_displays(
        spark,
        *input_paths,
        new_scratch_path(spark, "ward-displays"),
        as_of,
        total_beds,
        ward_id,
    )
    return project(
        displays.select("document.*", "msg_value"),
        ward_id="wardId",
        total_beds="totalBeds",
        occupied_beds="occupiedBeds",
        free_beds="greatest(totalBeds - occupiedBeds, 0)",
        **{level.lower(): f"summary['{level}']" for level in RISK_LEVELS},
        patient_scores="array_join(transform(patients, card -> concat(card.patientId, '=', card.mewsScore)), ',')",
        document="msg_value",
    )


def live_board_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Stream the vitals and MEWS tables and return the final state of the live board."""
    job = LiveBoard(spark, new_scratch_path(spark, "live-board"), as_of)
    return job.drain(
        stream_table(spark, data_dir, "vital_points"),
        stream_table(spark, data_dir, "mews_points"),
    )
