"""Clinical constants and coded values shared by all jobs."""

from typing import NamedTuple


class Vital(NamedTuple):
    """A vital sign's identifiers, plausible sensor range and normal clinical range."""

    parameter: str
    column: str
    loinc_code: str
    plausible: tuple[float, float]
    normal: tuple[float, float]


# The six monitored vital signs. Both ranges are inclusive.
HEART_RATE = Vital("heartRate", "heart_rate", "8867-4", (0.0, 300.0), (60.0, 100.0))
SYS_BP = Vital("sysBP", "sys_bp", "8480-6", (0.0, 300.0), (90.0, 140.0))
DIA_BP = Vital("diaBP", "dia_bp", "8462-4", (0.0, 200.0), (60.0, 90.0))
SPO2 = Vital("spo2", "spo2", "2708-6", (0.0, 100.0), (95.0, 100.0))
RESP_RATE = Vital("respiratoryRate", "resp_rate", "9279-1", (0.0, 60.0), (12.0, 20.0))
TEMPERATURE = Vital("temperature", "temperature", "8310-5", (30.0, 43.0), (36.1, 37.5))

VITALS = (HEART_RATE, SYS_BP, DIA_BP, SPO2, RESP_RATE, TEMPERATURE)
VITAL_COLUMNS = tuple(vital.column for vital in VITALS)
PARAMETERS = tuple(vital.parameter for vital in VITALS)

# Overrides for the plausible ranges above, keyed by code.
Limits = dict[str, tuple[float, float]]

# The order in which a diagnostic lists anomalies; the first one is reported as the alert's cause.
REPORT_ORDER = (HEART_RATE, RESP_RATE, SPO2, SYS_BP, DIA_BP, TEMPERATURE)


class ScoreTerm(NamedTuple):
    """An early warning score component: (upper bound, points) bands, and the points above the last band."""

    column: str
    vital: Vital
    steps: tuple[tuple[float, int], ...]
    above: int


# Scoring bands for the Modified Early Warning Score (MEWS). Upper bounds are inclusive.
SCORE_TERMS = (
    ScoreTerm(
        "hr_score", HEART_RATE, ((40, 3), (50, 2), (100, 0), (110, 1), (129, 2)), 3
    ),
    ScoreTerm("sbp_score", SYS_BP, ((70, 3), (80, 2), (100, 1), (199, 0)), 2),
    ScoreTerm("rr_score", RESP_RATE, ((8, 3), (11, 1), (20, 0), (25, 1), (35, 2)), 3),
    ScoreTerm("temp_score", TEMPERATURE, ((35, 2), (36, 1), (38, 0), (38.5, 1)), 2),
)
TERM_COLUMNS = tuple(term.column for term in SCORE_TERMS)

# Maps each score component's published name to its column. No device measures consciousness (AVPU), so it is 0.
SCORE_COMPONENTS = {term.vital.parameter: term.column for term in SCORE_TERMS} | {
    "avpu": "avpu_score"
}

# Risk levels from lowest to highest, and the minimum score for each elevated level.
RISK_LEVELS = ("STABLE", "WARNING", "CRITICAL", "EMERGENCY")
MIN_SCORE_BY_RISK_LEVEL = {"WARNING": 5, "CRITICAL": 7, "EMERGENCY": 9}
URGENT_LEVELS = ("CRITICAL", "EMERGENCY")

# Trend detection: history length, minimum sample count, and percent thresholds for drift and rapid change.
HISTORY_SIZE = 10
TREND_MIN_VALUES = 3
DRIFT_PERCENT = 5
RAPID_PERCENT = 15

# A value is flagged when it is more than this many standard deviations from the baseline, provided
# the baseline's sample count and standard deviation both exceed these minimums.
DEVIATION_SIGMAS = 3
BASELINE_MIN_SAMPLES = 5
BASELINE_MIN_STDDEV = 0.5

# The suppression window for repeat alerts, and the inactivity timeout after which a device is idle.
SILENCE_SECONDS = 30
IDLE_SECONDS = 30

UNKNOWN = "unknown"
UNASSIGNED = "unassigned"
