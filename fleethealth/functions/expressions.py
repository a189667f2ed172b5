"""Column expressions: health formulas, risk bands, dates and seeded draws.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or", "round_half_away", "to_double_rounded", "health_status", "health_score_pct",
    "status_penalty", "clamp", "rul_days", "rul_label", "risk_band", "seeded_int",
    "seeded_unit", "days_between", "hour_start", "hours_between", "as_of_literal",
    "as_of_date", "sensor_label", "safe_ratio",
]

AnyCol = Column | str


def col_or(c: AnyCol) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: AnyCol, digits: int = 0) -> Column:
    """Round half away from zero. On decimals Spark's ``round`` is exact HALF_UP."""
    return F.round(col_or(c), digits)


def to_double_rounded(c: AnyCol, digits: int) -> Column:
    """Exact decimal rounding, then a double for reporting."""
    return round_half_away(c, digits).cast("double")


def safe_ratio(num: AnyCol, den: AnyCol) -> Column:
    """``num / den``; NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(col_or(num), col_or(den))


def health_status(vibration: AnyCol, vib_threshold: AnyCol, temperature: AnyCol,
                  temp_threshold: AnyCol, critical_first: bool = False) -> Column:
    """HEALTHY / WARNING / CRITICAL from vibration and temperature.

    The 90 % warning test comes first, so for non-negative thresholds CRITICAL is
    unreachable; ``critical_first=True`` tests the hard limit first instead.
    A comparison involving NULL is false. Decimals compare exactly.
    """
    v, vt, t, tt = map(col_or, (vibration, vib_threshold, temperature, temp_threshold))
    warn = F.coalesce((v > F.lit(0.9).cast("decimal(2,1)") * vt), F.lit(False)) | \
        F.coalesce((t > F.lit(0.9).cast("decimal(2,1)") * tt), F.lit(False))
    crit = F.coalesce(v > vt, F.lit(False))
    if critical_first:
        return F.when(crit, "CRITICAL").when(warn, "WARNING").otherwise("HEALTHY")
    return F.when(warn, "WARNING").when(crit, "CRITICAL").otherwise("HEALTHY")


def health_score_pct(vibration: AnyCol, vib_threshold: AnyCol, temperature: AnyCol,
                     temp_threshold: AnyCol) -> Column:
    """Percent headroom of the worse of vibration and |temperature| vs. thresholds.

    ``100 * (1 - max(v / vt, |t| / |tt|))`` rounded half away from zero to one
    decimal, in exact decimal arithmetic. NULL when either ratio is NULL (missing
    reading or threshold, or a zero threshold). Negative past a threshold.
    """
    v, vt, t, tt = map(col_or, (vibration, vib_threshold, temperature, temp_threshold))
    r_v = safe_ratio(v, vt)
    r_t = safe_ratio(F.abs(t), F.abs(tt))
    worst = F.when(r_v.isNotNull() & r_t.isNotNull(), F.greatest(r_v, r_t))
    return to_double_rounded(F.lit(100) * (F.lit(1) - worst), 1)


# Penalty in days taken off the remaining-life estimate for an asset's registry status.
STATUS_PENALTY = {"CRITICAL": 150, "OFFLINE": 170, "WARNING": 80}


def status_penalty(status: AnyCol) -> Column:
    s = col_or(status)
    expr = F.lit(0)
    for name, days in reversed(list(STATUS_PENALTY.items())):
        expr = F.when(s == name, F.lit(days)).otherwise(expr)
    return expr


def clamp(c: AnyCol, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (Spark's least/greatest would skip it)."""
    c = col_or(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def rul_days(days_since_last_failure: AnyCol, status: AnyCol, health_score: AnyCol) -> Column:
    """Rule-based remaining useful life in whole days, within 5..365.

    ``days_since_last_failure - penalty(status) + 1.5 * (health_score - 50)``,
    clamped, then rounded half away from zero (30.5 gives 31).
    """
    raw = (col_or(days_since_last_failure).cast("decimal(12,1)") - status_penalty(status)
           + F.lit(1.5).cast("decimal(2,1)") * (col_or(health_score) - F.lit(50)))
    return round_half_away(clamp(raw, 5, 365), 0).cast("int")


def rul_label(days_since_last_failure: AnyCol, status: AnyCol, key: AnyCol,
              seed: int = 42) -> Column:
    """Noisy training target: (days since failure, or 200) - penalty + noise in [-30, 30].

    The noise is an integer drawn from the key and seed alone; the result is
    clamped to [5, 365].
    """
    base = F.coalesce(col_or(days_since_last_failure), F.lit(200)) - status_penalty(status)
    noise = seeded_int(key, seed, -30, 30, salt="rul_label")
    return clamp(base + noise, 5, 365).cast("int")


def risk_band(days: AnyCol) -> Column:
    """IMMINENT up to 7 days, SOON to 30, MONITOR to 90, otherwise (and NULL) HEALTHY."""
    d = col_or(days)
    return (F.when(d <= 7, "IMMINENT").when(d <= 30, "SOON").when(d <= 90, "MONITOR")
            .otherwise("HEALTHY"))


def _hash_bigint(key: AnyCol, seed: int, salt: str) -> Column:
    """A non-negative 60-bit integer from md5(salt:seed:key); stable across engines."""
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), col_or(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_int(key: AnyCol, seed: int, lo: int, hi: int, salt: str = "draw") -> Column:
    """An integer in [lo, hi], fixed by the key and seed, roughly uniform."""
    return (F.lit(lo) + F.pmod(_hash_bigint(key, seed, salt), F.lit(hi - lo + 1))).cast("int")


def seeded_unit(key: AnyCol, seed: int, salt: str = "unit") -> Column:
    """A number in [0, 1) fixed by the key and seed."""
    return _hash_bigint(key, seed, salt).cast("double") / F.lit(float(1 << 60))


def as_of_literal(as_of) -> Column:
    """A timestamp_ntz literal for the evaluation time."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.combine(as_of, _dt.time())
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of) -> Column:
    return as_of_literal(as_of).cast("date")


def days_between(start: AnyCol, end: AnyCol) -> Column:
    """Calendar-day boundaries from start to end: date(end) - date(start)."""
    return F.datediff(col_or(end).cast("date"), col_or(start).cast("date"))


def hour_start(ts: AnyCol) -> Column:
    """Truncate a timestamp_ntz to the hour without any time-zone conversion."""
    t = col_or(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hours_between(start: AnyCol, end: AnyCol) -> Column:
    """Signed hours from start to end, as a double, from exact microseconds."""
    return F.timestamp_diff("MICROSECOND", col_or(start), col_or(end)).cast("double") / 3.6e9


def sensor_label(c: AnyCol) -> Column:
    """Display name of a sensor column: unit suffix dropped, spaces, title case."""
    x = col_or(c)
    for suffix in ("_mm_s", "_c", "_bar", "_a"):  # unit suffixes, removed in this order
        x = F.replace(x, F.lit(suffix), F.lit(""))
    return F.initcap(F.replace(x, F.lit("_"), F.lit(" ")))
