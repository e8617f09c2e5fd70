"""Device bindings, connections and inactivity, derived from the collector's activity log.

A login (``auth``) binds a device to a patient and opens its connection; a ``disconnect`` ends both.
Events are ordered by timestamp, then by id.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from pulseward.functions.sql import (
    conditional_array,
    last_non_null,
    literal,
    is_in,
    struct,
)
from pulseward.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_timestamp,
    micros_between,
    add_micros,
    to_utc_date,
)
from pulseward.operators.messages import MESSAGE_TYPES
from pulseward.operators.timeline import (
    Timeline,
    latest,
    previous_non_null,
    running_sum,
    next_non_null,
)
from pulseward.relational import aggregate, derive, project
from pulseward.sources.scratch import materialize_if_large
from pulseward.vocabulary import IDLE_SECONDS, UNKNOWN

EVENT_ORDER = ("ts", "event_id")
HEALTH_CHECK_INTERVAL_SECONDS = 10

_CONTROL_EVENT_KINDS = ("auth", "disconnect")
_EVENT_SORT_KEY = "struct(ts, event_id)"
_IS_LOGIN = "event_kind = 'auth'"
# Binding state after a login or disconnect: its start time and patient (null after a disconnect).
_BINDING = f"""IF(event_kind = 'vitals', NULL,
                  {struct(since="ts", patient_id=f"IF({_IS_LOGIN}, coalesce(patient_id, ''), NULL)")})"""


def usable(events: DataFrame, kinds: tuple[str, ...] = MESSAGE_TYPES) -> DataFrame:
    """Filter to events of the given kinds that have a non-null device id."""
    return events.where(f"device_id IS NOT NULL AND {is_in('event_kind', kinds)}")


def get_latest_bindings(events: DataFrame) -> DataFrame:
    """Return the latest binding of each device that ever logged in, with its release time if it has ended."""
    next_disconnect = next_non_null("IF(event_kind = 'disconnect', ts, NULL)")
    logins = (
        _build_device_timeline(events, _CONTROL_EVENT_KINDS)
        .scan(released_at=next_disconnect)
        .where(_IS_LOGIN)
    )
    binding = struct(
        last_patient_id="coalesce(patient_id, '')",
        bound_at="ts",
        released_at="released_at",
    )
    latest_df = aggregate(
        logins.rows, ["device_id"], binding=f"max_by({binding}, {_EVENT_SORT_KEY})"
    )
    current_patient = "IF(binding.released_at IS NULL, binding.last_patient_id, NULL) AS current_patient_id"
    return project(latest_df, "device_id", current_patient, "binding.*")


def get_devices_by_patient(events: DataFrame) -> DataFrame:
    """Return the devices currently bound to each patient, with totals across all patients."""
    devices_df = aggregate(
        usable(events, _CONTROL_EVENT_KINDS),
        ["device_id"],
        binding=f"max_by({_BINDING}, {_EVENT_SORT_KEY})",
    )
    bound_df = materialize_if_large(
        project(devices_df, "device_id", "binding.patient_id").where(
            "patient_id IS NOT NULL"
        ),
        "bound",
    )
    totals_df = project(
        bound_df,
        totals=struct(
            total_devices="count(*)", total_patients="count(DISTINCT patient_id)"
        ),
    )
    per_patient_df = aggregate(
        bound_df,
        ["patient_id"],
        device_ids="array_join(sort_array(collect_list(device_id)), ',')",
        device_count="count(*)",
    )
    return project(
        per_patient_df.withColumn("totals", totals_df.scalar()),
        "* EXCEPT (totals)",
        "totals.*",
    )


def count_devices_by_type(events: DataFrame) -> DataFrame:
    """Count the online, offline and unregistered (never logged in) devices of each type."""
    devices_df = aggregate(
        usable(events),
        ["device_id"],
        known_type=last_non_null("device_type", _EVENT_SORT_KEY),
        registered=f"bool_or({_IS_LOGIN})",
        online=f"max_by({_IS_LOGIN}, {_EVENT_SORT_KEY}) FILTER (WHERE event_kind <> 'vitals')",
    )
    return aggregate(
        devices_df,
        [f"coalesce(known_type, '{UNKNOWN}') AS device_type"],
        online_devices="count_if(online)",
        offline_devices="count_if(registered AND NOT online)",
        unregistered_devices="count_if(NOT registered)",
    )


def get_open_connections(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the devices connected at ``as_of``, with the time since their last activity and an idle flag."""
    devices_df = aggregate(
        usable(events).where(f"ts <= {literal(as_of)}"),
        ["device_id"],
        binding=last_non_null(_BINDING, _EVENT_SORT_KEY),
        last_activity_at="max(ts)",
    )
    inactive_micros = micros_between("last_activity_at", literal(as_of))
    return project(
        devices_df.where("binding.patient_id IS NOT NULL"),
        "device_id",
        "binding.patient_id",
        "binding.since AS connected_at",
        "last_activity_at",
        silent_ms=f"{inactive_micros} div {MILLISECOND}",
        idle=f"{inactive_micros} > {IDLE_SECONDS * SECOND}",
    )


def get_status_changes(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each device's status transitions: online on activity, offline on a disconnect or idle timeout."""
    idle_at = add_micros("ts", IDLE_SECONDS * SECOND)
    is_active = "event_kind <> 'disconnect'"
    timeline = _build_device_timeline(events).scan(
        before=previous_non_null(struct(active=is_active, idle_at=idle_at)),
        next_ts=next_non_null("ts"),
    )
    was_online = "((before.active AND ts <= before.idle_at) IS TRUE)"
    changes = conditional_array(
        [
            (
                f"({is_active}) <> {was_online}",
                struct(
                    new_status=f"IF({is_active}, 'online', 'offline')",
                    cause="event_kind",
                    changed_at="ts",
                ),
            ),
            (
                f"{is_active} AND {idle_at} < coalesce(next_ts, {literal(as_of)})",
                struct(new_status="'offline'", cause="'idle'", changed_at=idle_at),
            ),
        ]
    )
    change_timeline = (
        timeline.derive(changes=changes)
        .where("size(changes) > 0")
        .scan(so_far=running_sum("size(changes)"))
    )
    exploded_df = project(
        change_timeline.rows,
        "device_id",
        "so_far - size(changes) AS earlier",
        "posexplode(changes) AS (place, change)",
    )
    return project(
        exploded_df, "device_id", "earlier + place + 1 AS change_no", "change.*"
    )


def binding_history(events: DataFrame) -> DataFrame:
    """Return the validity interval of each device-to-patient binding, and whether it was a transfer."""
    timeline = _get_binding_changes(events).scan(
        ending=next_non_null(
            struct(ts="ts", reason=f"IF({_IS_LOGIN}, 'rebound', 'disconnect')")
        ),
        served_before=previous_non_null("binding.patient_id"),
        binding_no=running_sum(f"int({_IS_LOGIN})"),
    )
    return project(
        timeline.where(_IS_LOGIN).rows,
        "device_id",
        "binding_no",
        "binding.patient_id",
        valid_from="ts",
        valid_to="ending.ts",
        end_reason="ending.reason",
        transferred="(served_before <> binding.patient_id) IS TRUE",
    )


def find_binding_mismatches(events: DataFrame) -> DataFrame:
    """Return the vitals messages whose device was unbound, or bound to a different patient than the message's."""
    vitals_df = project(
        _build_device_timeline(events)
        .scan(binding=latest(_BINDING))
        .where("event_kind = 'vitals'")
        .rows,
        "event_id",
        "device_id",
        "ts",
        claimed_patient_id="coalesce(patient_id, '')",
        bound_patient_id="binding.patient_id",
        problem="IF(bound_patient_id IS NULL, 'unbound', 'other_patient')",
    )
    return vitals_df.where("NOT claimed_patient_id <=> bound_patient_id")


def count_connections_by_minute(events: DataFrame) -> DataFrame:
    """Count the connections opened, closed and still open at the end of each minute with an open or close."""
    per_minute_df = aggregate(
        _get_binding_changes(events)
        .where("binding.patient_id IS NULL OR before.patient_id IS NULL")
        .rows,
        [
            f"{to_utc_date('ts')} AS day",
            f"{floor_timestamp('ts', MINUTE)} AS minute_start",
        ],
        opened=f"count_if({_IS_LOGIN})",
        closed=f"count_if(NOT {_IS_LOGIN})",
    )
    per_minute_df = materialize_if_large(per_minute_df, "minutes")
    # The running total is partitioned by day, then offset by the net total of all prior days.
    per_day_df = aggregate(per_minute_df, ["day"], balance="sum(opened - closed)")
    balances_df = project(per_day_df, balances="collect_list(struct(day, balance))")
    prior_days_total = "aggregate(balances, 0L, (total, other) -> total + IF(other.day < day, other.balance, 0L))"
    running_total_df = derive(
        per_minute_df,
        today="sum(opened - closed) OVER (PARTITION BY day ORDER BY minute_start)",
    )
    return project(
        running_total_df.withColumn("balances", balances_df.scalar()),
        "minute_start",
        "opened",
        "closed",
        active_at_end=f"today + {prior_days_total}",
    )


def detect_idle_warnings(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the idle periods that a health check run every ten seconds, up to ``as_of``, warns about.

    The checks within an idle period are counted arithmetically, so long periods cost nothing
    extra. ``ts`` and ``event_id`` are those of the last event before the idle period.
    """
    interval_micros = HEALTH_CHECK_INTERVAL_SECONDS * SECOND
    login_state = struct(online=_IS_LOGIN, patient_id="patient_id")
    timeline = _build_device_timeline(events).scan(
        login=latest(f"IF(event_kind = 'vitals', NULL, {login_state})"),
        next_ts=next_non_null("ts"),
    )
    gaps_df = project(
        timeline.where("login.online")
        .derive(until=f"least({add_micros('next_ts', -1)}, {literal(as_of)})")
        .rows,
        "device_id",
        *EVENT_ORDER,
        "login.patient_id",
        first_warning_ts=add_micros(
            floor_timestamp(add_micros("ts", IDLE_SECONDS * SECOND), interval_micros),
            interval_micros,
        ),
        last_warning_ts=floor_timestamp("until", interval_micros),
        warnings=f"{micros_between('first_warning_ts', 'last_warning_ts')} div {interval_micros} + 1",
    )
    return gaps_df.where("warnings > 0")


def detect_signal_losses(
    events: DataFrame, device_types: DataFrame, as_of: datetime
) -> DataFrame:
    """Return an alert for each vitals message followed by inactivity for over twice the device's reporting period."""
    timeline = _build_device_timeline(events, ("vitals", "disconnect")).scan(
        next_event_ts=next_non_null("ts")
    )
    candidates_df = project(
        timeline.rows.where("event_kind = 'vitals'").join(device_types, "device_type"),
        "event_id",
        "device_id",
        "device_type",
        "patient_id",
        "ts",
        alert_ts=add_micros("ts", f"period_ms * {2 * MILLISECOND}L"),
        next_event_ts="next_event_ts",
        alert_type="'SIGNAL_LOSS'",
        severity="'WARNING'",
    )
    return candidates_df.where(f"alert_ts < coalesce(next_event_ts, {literal(as_of)})")


def _build_device_timeline(
    events: DataFrame, kinds: tuple[str, ...] = MESSAGE_TYPES
) -> Timeline:
    return Timeline.of(usable(events, kinds), ["device_id"], EVENT_ORDER, distinct=True)


def _get_binding_changes(events: DataFrame) -> Timeline:
    """Return the events that change a binding, with the new (``binding``) and previous (``before``) state."""
    control_events = (
        _build_device_timeline(events, _CONTROL_EVENT_KINDS)
        .derive(binding=_BINDING)
        .scan(before=previous_non_null("binding"))
    )
    return control_events.where("NOT binding.patient_id <=> before.patient_id")
