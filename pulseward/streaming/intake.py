"""Streaming consumer of the alert and diagnostic topics (``schemas.TOPIC_ENTRIES``) for a diagnosis system.

The topics are independent and have at-least-once delivery, so a diagnostic can arrive any time before
or after its alert. A stream-stream join would require a bound on that delay. Instead, both sides are
stored in state tables with Bloom filters, and each micro-batch looks up only its own ids and traces.
"""

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.json_text import (
    is_number,
    parse_json_object,
    get_variant_string,
)
from pulseward.functions.sql import is_in, struct
from pulseward.functions.times import to_utc_date
from pulseward.operators import documents
from pulseward.operators.timeline import attach_salted
from pulseward.plans.monitoring import ALERT_TOPIC, DIAGNOSTIC_TOPIC
from pulseward.plans.runs import Action
from pulseward.relational import derive, with_expensive_column, project, union_by_name
from pulseward.sources.outputs import AppendOnlyTable, Publication
from pulseward.sources.stores import MergeOnReadTable
from pulseward.sources.tables import repartition_if_small
from pulseward.sources.topics import Topic
from pulseward.streaming.job import StreamJob
from pulseward.streaming.seen import IDENTITY_COLUMN, SeenIdIndex
from pulseward.vocabulary import UNKNOWN, VITALS

_URGENT_SEVERITIES = ("CRITICAL", "EMERGENCY")
_ARRIVAL_ORDER = ("published_at", "entry_id")


class DiagnosisIntake(StreamJob):
    """Deduplicate alerts, join each to the first diagnostic for its trace and patient, and publish urgent cases.

    A case is upserted into ``cases`` as soon as its alert arrives, and updated when its diagnostic arrives.
    Urgent cases are also published to the ``urgent`` topic, keyed by patient, and republished when they
    change. Entries without a trace id and alerts without an id are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        self.cases = MergeOnReadTable(
            spark,
            f"{output}/cases",
            ["alert_id", "alert_ts"],
            to_utc_date("alert_ts"),
            buckets=buckets,
        )
        self.urgent = Topic(spark, f"{output}/urgent")
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine")
        self._documents = SeenIdIndex(
            spark, f"{output}/state/documents", buckets=buckets
        )
        self._alerts_by_link = SeenIdIndex(
            spark, f"{output}/state/links", "alert_identity", buckets=buckets
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_by_name(*streams).where(
            is_in("topic", (ALERT_TOPIC, DIAGNOSTIC_TOPIC))
        )

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        parsed_df = self.store(parse_intake_documents(batch_df))
        valid_df = parsed_df.where(f"{IDENTITY_COLUMN} IS NOT NULL").select(
            IDENTITY_COLUMN, "link", *_ARRIVAL_ORDER, "alert", "diagnostic"
        )
        deduplicated_df = self._documents.first_deliveries(
            valid_df, batch_id, f"struct({', '.join(_ARRIVAL_ORDER)})"
        )
        new_df = self.store(deduplicated_df.select(valid_df.columns), "documents")
        existing_df = self._related(new_df, batch_id)
        cases = self.store(
            _build_cases(
                new_df
                if existing_df is None
                else union_by_name(
                    new_df, existing_df.join(new_df, IDENTITY_COLUMN, "anti")
                )
            ),
            "cases",
        )

        def build_publish_action(output: Publication) -> Action:
            if existing_df is None:
                return lambda: output.add(cases, batch_id)
            return lambda: output.revise(_build_cases(existing_df), cases, batch_id)

        linked_alerts_df = new_df.where("alert IS NOT NULL AND link IS NOT NULL")
        return [
            build_publish_action(
                Publication(self.cases.keys, lambda df: df, self.cases.upsert)
            ),
            build_publish_action(Publication.to(self.urgent, _build_urgent_entries)),
            lambda: self.quarantine.write(
                parsed_df.where("NOT usable").select(batch_df.columns), batch_id
            ),
            *self._documents.writes(new_df, batch_id),
            *self._alerts_by_link.writes(
                linked_alerts_df.select("link", IDENTITY_COLUMN).toDF(
                    IDENTITY_COLUMN, "alert_identity"
                ),
                batch_id,
            ),
        ]

    def result(self) -> DataFrame:
        return self.cases.read()

    def _related(self, new_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the stored alerts and diagnostics of all cases affected by the new documents."""
        pending_alerts_df = self._alerts_by_link.find(
            new_df.where("alert IS NULL"), batch_id
        )
        ids_df = union_by_name(
            new_df.select(IDENTITY_COLUMN),
            pending_alerts_df
            and project(pending_alerts_df, **{IDENTITY_COLUMN: "alert_identity"}),
        )
        if (matched_df := self._documents.find(ids_df, batch_id)) is None:
            return None
        stored_alerts_df = self.store(matched_df.where("alert IS NOT NULL"), "alerts")
        links_df = project(
            union_by_name(new_df, stored_alerts_df).where(
                "alert IS NOT NULL AND link IS NOT NULL"
            ),
            **{IDENTITY_COLUMN: "link"},
        )
        return union_by_name(
            stored_alerts_df,
            self.store(self._documents.find(links_df, batch_id), "diagnostics"),
        )


def parse_intake_documents(entries_df: DataFrame) -> DataFrame:
    """Parse each entry into a ``usable`` flag and an ``alert`` or ``diagnostic`` struct. Fields of the wrong type are null.

    ``link`` is the join key, built from the trace and patient ids. It is also a diagnostic's deduplication key
    (``identity``), since only the first diagnostic per link is used. Only unusable entries retain their raw payload.
    """
    header_fields = "traceId patientId alertId messageId type severity".split()
    is_alert = f"topic = '{ALERT_TOPIC}'"
    parsed_df = with_expensive_column(
        repartition_if_small(entries_df),
        "_head",
        parse_json_object(
            "msg_value", ", ".join(f"{field} variant" for field in header_fields)
        ),
    )
    body_expr = parse_json_object("msg_value", "mews variant, vitals variant")
    parsed_df = with_expensive_column(
        parsed_df, "_body", f"IF({is_alert}, NULL, {body_expr})"
    )
    flattened_df = derive(
        parsed_df,
        **{field: get_variant_string(f"_head.{field}") for field in header_fields},
    )

    def get_body_field(section: str, path: str) -> str:
        return f"try_variant_get(_body.{section}, '$.{path}')"

    def to_double(value: str) -> str:
        return f"IF({is_number(value)}, try_cast({value} AS double), NULL)"

    alert = struct(
        alert_id="alertId",
        trace_id="traceId",
        patient_id="patientId",
        alert_type="type",
        severity="severity",
        alert_ts="published_at",
        urgent=f"({is_in('severity', _URGENT_SEVERITIES)}) IS TRUE",
    )
    score = get_body_field("mews", "totalScore")
    diagnostic = struct(
        diagnostic_id="messageId",
        diagnostic_ts="published_at",
        total_score=f"IF(schema_of_variant({score}) = 'BIGINT', try_cast({score} AS int), NULL)",
        risk_level=get_variant_string(get_body_field("mews", "riskLevel")),
        **{
            vital.column: to_double(
                get_body_field("vitals", f"{vital.parameter}.value")
            )
            for vital in VITALS
        },
    )
    validated_df = derive(
        flattened_df,
        usable=f"(traceId <> '' AND (NOT {is_alert} OR alertId <> '')) IS TRUE",
    )
    return project(
        derive(validated_df, msg_value="IF(usable, NULL, msg_value)"),
        *entries_df.columns,
        "usable",
        link="concat('trace ', length(traceId), ' ', traceId, patientId)",
        identity=f"CASE WHEN usable THEN IF({is_alert}, concat('alert ', alertId), link) END",
        alert=f"IF({is_alert}, {alert}, NULL)",
        diagnostic=f"IF({is_alert}, NULL, {diagnostic})",
    )


def _build_cases(deduplicated_df: DataFrame) -> DataFrame:
    alerts_df = deduplicated_df.where("alert IS NOT NULL").select(
        IDENTITY_COLUMN, "link", "alert"
    )
    diagnostics_df = deduplicated_df.where("alert IS NULL").select("link", "diagnostic")
    return attach_salted(alerts_df, diagnostics_df, ["link"], [IDENTITY_COLUMN]).select(
        "alert.*", "diagnostic.*"
    )


def _build_urgent_entries(cases: DataFrame) -> DataFrame:
    key = f"coalesce(patient_id, '{UNKNOWN}')"
    return documents.with_topic_columns(
        cases.where("urgent"), key=key, ts="alert_ts", identity=("alert_id",)
    )
