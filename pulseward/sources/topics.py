"""Output topics for streaming jobs, stored in a directory and optionally mirrored to Kafka."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.relational import derive
from pulseward.sources import kafka
from pulseward.sources.outputs import RETRACTED_COLUMN, ChangelogTable

ENTRY_KEY = ("msg_key", "entry_id")


class Topic(ChangelogTable):
    """A changelog of ``schemas.TOPIC`` entries, mirrored to a Kafka topic named after its directory if servers are given.

    Corrected documents are republished, and retracted ones are republished with ``"withdrawn": true``.
    Delivery is exactly-once to the directory and at-least-once to Kafka.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bootstrap_servers: str | None = None,
        **options: object,
    ):
        super().__init__(spark, path, ENTRY_KEY, **options)
        self._servers = bootstrap_servers

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        if RETRACTED_COLUMN in rows.columns:
            retraction_expr = f"""concat(left(msg_value, length(msg_value) - 1), ',"{RETRACTED_COLUMN}":true}}')"""
            rows = derive(
                rows, msg_value=f"IF({RETRACTED_COLUMN}, {retraction_expr}, msg_value)"
            ).select(rows.columns)
        is_new = super().write(rows, batch_id)
        if self._servers:
            kafka.publish(
                self.log([batch_id]), self._servers, self.path.rpartition("/")[2]
            )
        return is_new
