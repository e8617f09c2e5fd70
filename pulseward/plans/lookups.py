"""Single-patient queries against a directory of tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.sql import literal
from pulseward.functions.times import Period
from pulseward.operators import patient_pages
from pulseward.relational import project
from pulseward.sources.tables import read_table


def ask_about_patient(
    spark: SparkSession,
    data_dir: str,
    patient_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
    parameters: str = "",
    severity: str = "",
    page_size: int | None = None,
) -> DataFrame:
    """Return one patient's paginated vitals, scores and alerts, by default for the last 24 hours.

    The patient and time range predicates are pushed down to the scans, so little unrelated data is read.
    """
    end = end or datetime.now(UTC)
    period = Period(start or end - timedelta(hours=24), end)
    request = project(
        spark.range(1, numPartitions=1),
        request_id="id",
        patient_id=literal(patient_id),
        start_ts=literal(period.start),
        end_ts=literal(period.end),
        parameters=f"array_remove(split({literal(parameters)}, ' *, *'), '')",
        severity=literal(severity),
        page_size=f"int({'NULL' if page_size is None else page_size})",
    )
    predicate = f"patient_id = {literal(patient_id)} AND {period.holds()}"
    tables = (
        read_table(spark, data_dir, name).where(predicate)
        for name in patient_pages.SOURCE_TABLES
    )
    return (
        patient_pages.answer(request, *tables, period)
        .orderBy("section", "entry_no")
        .drop("request_id")
    )
