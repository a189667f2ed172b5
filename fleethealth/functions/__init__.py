"""Column expressions shared by the operators; all run inside the JVM."""

from fleethealth.functions.expressions import (
    col_or,
    round_half_away,
    to_double_rounded,
    health_status,
    health_score_pct,
    status_penalty,
    clamp,
    rul_days,
    rul_label,
    risk_band,
    seeded_int,
    seeded_unit,
    days_between,
    hour_start,
    hours_between,
    as_of_literal,
    as_of_date,
    sensor_label,
    safe_ratio,
)

__all__ = [
    "col_or",
    "round_half_away",
    "to_double_rounded",
    "health_status",
    "health_score_pct",
    "status_penalty",
    "clamp",
    "rul_days",
    "rul_label",
    "risk_band",
    "seeded_int",
    "seeded_unit",
    "days_between",
    "hour_start",
    "hours_between",
    "as_of_literal",
    "as_of_date",
    "sensor_label",
    "safe_ratio",
]
