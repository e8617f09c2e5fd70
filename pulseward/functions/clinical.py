"""SQL expressions for clinical rules: score components, risk levels, trends and baseline deviations."""

from pulseward.functions.sql import literal, lookup
from pulseward.vocabulary import (
    BASELINE_MIN_SAMPLES,
    BASELINE_MIN_STDDEV,
    DEVIATION_SIGMAS,
    DRIFT_PERCENT,
    MIN_SCORE_BY_RISK_LEVEL,
    RAPID_PERCENT,
    RISK_LEVELS,
    TREND_MIN_VALUES,
    VITALS,
    Limits,
    ScoreTerm,
)


def score_component(term: ScoreTerm, value: str) -> str:
    """Return the points for ``value`` on one component of the early-warning score."""
    cases = " ".join(
        f"WHEN {value} <= {literal(float(limit))} THEN {points}"
        for limit, points in term.steps
    )
    return f"CASE {cases} ELSE {term.above} END"


def classify_risk_level(score: str, otherwise: str = "'STABLE'") -> str:
    """Map a total score to its risk level, or to ``otherwise`` if it is below the warning threshold."""
    cases = " ".join(
        f"WHEN {score} >= {min_score} THEN '{level}'"
        for level, min_score in reversed(MIN_SCORE_BY_RISK_LEVEL.items())
    )
    return f"CASE {cases} ELSE {otherwise} END"


def escalate_risk_level(level: str) -> str:
    """Return the next higher risk level, capped at the highest."""
    return lookup(level, dict(zip(RISK_LEVELS, RISK_LEVELS[1:])), default=level)


def display_band(score: str) -> str:
    """Map a score to its dashboard colour class."""
    return f"CASE WHEN {score} >= 6 THEN 'danger' WHEN {score} >= 4 THEN 'warn' ELSE 'safe' END"


def percent_change(start: str, end: str) -> str:
    """Return the percent change from ``start`` to ``end``, or 0 if ``start`` is not positive."""
    return f"IF({start} > 0, (({end} - {start}) / {start}) * 100D, 0D)"


def history_percent_change(history: str) -> str:
    """Return the percent change from the mean of an array's two oldest values to the mean of its two newest."""
    start_mean = f"((get({history}, 0) + get({history}, 1)) / 2D)"
    end_mean = f"((try_element_at({history}, -2) + try_element_at({history}, -1)) / 2D)"
    return f"IF(size({history}) >= {TREND_MIN_VALUES}, {percent_change(start_mean, end_mean)}, 0D)"


def is_rapid_change(pct_change: str) -> str:
    """Check whether the absolute percent change exceeds ``RAPID_PERCENT``."""
    return f"(abs({pct_change}) > {RAPID_PERCENT})"


def classify_trend(pct_change: str) -> str:
    """Classify a percent change as ``rapid_change``, ``rising``, ``falling`` or ``stable``. Null input returns null."""
    return f"""CASE WHEN {is_rapid_change(pct_change)} THEN 'rapid_change'
                    WHEN {pct_change} > {DRIFT_PERCENT} THEN 'rising'
                    WHEN {pct_change} < -{DRIFT_PERCENT} THEN 'falling'
                    WHEN {pct_change} IS NOT NULL THEN 'stable' END"""


def deviates(value: str, count: str, mean: str, stddev: str) -> str:
    """Check whether ``value`` is a z-score outlier. False if the baseline has too few samples or too little variance."""
    has_baseline = f"{stddev} > {literal(BASELINE_MIN_STDDEV)} AND {count} > {BASELINE_MIN_SAMPLES}"
    return f"IF({has_baseline}, abs({value} - {mean}) / {stddev} > {DEVIATION_SIGMAS}, false)"


def normal_range(parameter: str) -> tuple[str, str]:
    """Return the lower and upper bounds of a parameter's normal range, or nulls for unknown parameters."""
    low = lookup(parameter, {vital.parameter: vital.normal[0] for vital in VITALS})
    high = lookup(parameter, {vital.parameter: vital.normal[1] for vital in VITALS})
    return low, high


def plausible_range(loinc_code: str, limits: Limits | None = None) -> tuple[str, str]:
    """Return the bounds of a plausible sensor reading, or nulls for unknown codes. ``limits`` overrides defaults."""
    ranges = {vital.loinc_code: vital.plausible for vital in VITALS} | (limits or {})
    low, high = (
        lookup(loinc_code, {code: float(bounds[i]) for code, bounds in ranges.items()})
        for i in (0, 1)
    )
    return low, high
