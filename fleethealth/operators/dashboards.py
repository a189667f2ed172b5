"""Dashboard datasets: KPI tiles, donut shares and top-category bars from a spec.

A dashboard spec names a projection and, per visual, one aggregate (SUM,
AVERAGE or DISTINCT_COUNT) with an optional category filter. Each visual is a
DataFrame computed on the cluster; the projection can be persisted by the
caller when several visuals read it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _measure(agg: str, column: str, where: Column | None = None) -> Column:
    c = F.col(column)
    if where is not None:
        c = F.when(where, c)
    if agg == "SUM":
        return F.sum(c)
    if agg == "AVERAGE":
        return F.avg(c.cast("double"))
    if agg == "DISTINCT_COUNT":
        return F.count_distinct(c)
    raise ValueError(f"unknown aggregate {agg!r}")


@dataclass(frozen=True)
class Tile:
    label: str
    field: str
    agg: str
    filter: tuple[str, str] | None = None  # (column, value): count only matching rows


@dataclass(frozen=True)
class Donut:
    category: str
    value: str
    agg: str = "DISTINCT_COUNT"
    limit: int = 10


@dataclass(frozen=True)
class Bar:
    x: str
    y: str
    agg: str = "AVERAGE"
    color: str | None = None
    limit: int = 20


@dataclass(frozen=True)
class DashboardSpec:
    columns: tuple[str, ...]
    tiles: tuple[Tile, ...] = ()
    donut: Donut | None = None
    bar: Bar | None = None
    where: tuple[str, ...] = field(default=())  # columns that must be non-NULL


def kpi_tiles(df: DataFrame, tiles: tuple[Tile, ...]) -> DataFrame:
    """One row per tile (label, value as double), in the given order.

    All tiles are computed in a single aggregate, then unpivoted.
    """
    exprs = []
    for i, t in enumerate(tiles):
        where = (F.col(t.filter[0]) == F.lit(t.filter[1])) if t.filter else None
        exprs.append(_measure(t.agg, t.field, where).cast("double").alias(f"t{i}"))
    wide = df.agg(*exprs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(t.label).alias("tile"), F.col(f"t{i}").alias("value"))
        for i, t in enumerate(tiles)])).alias("t"))
    return long.select("t.i", "t.tile", "t.value").orderBy("i").drop("i")


def donut_data(df: DataFrame, donut: Donut, count_name: str = "n_assets") -> DataFrame:
    """Measure per category (non-NULL), top ``limit`` by measure, with percent share.

    The share is of the total over all categories, before the limit.
    """
    c = F.col(donut.category)
    g = df.filter(c.isNotNull()).groupBy(donut.category).agg(
        _measure(donut.agg, donut.value).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())  # one row per category
    shared = g.withColumn("pct", F.lit(100.0) * F.col(count_name) / total)
    return shared.orderBy(F.desc(count_name), F.asc(donut.category)).limit(donut.limit)


def bar_data(df: DataFrame, bar: Bar, value_name: str) -> DataFrame:
    """Measure per x category (and colour series) for the top ``limit`` x values.

    Categories are ranked by the measure over all their rows, largest first,
    ties to the smaller category; the kept categories are joined back with a
    semi join (at most ``limit`` keys, broadcast).
    """
    x = F.col(bar.x)
    base = df.filter(x.isNotNull())
    if bar.color:
        base = base.filter(F.col(bar.color).isNotNull())
    rank = base.groupBy(bar.x).agg(_measure(bar.agg, bar.y).alias("_m"))
    keep = rank.orderBy(F.desc_nulls_last("_m"), F.asc(bar.x)).limit(bar.limit).select(bar.x)
    kept = base.join(F.broadcast(keep), bar.x, "left_semi")
    keys = [bar.x] + ([bar.color] if bar.color else [])
    return kept.groupBy(*keys).agg(_measure(bar.agg, bar.y).alias(value_name))


def dataset(df: DataFrame, spec: DashboardSpec) -> DataFrame:
    """The spec's projection with its non-NULL filters."""
    out = df.select(*spec.columns)
    for c in spec.where:
        out = out.filter(F.col(c).isNotNull())
    return out


def dashboard(df: DataFrame, spec: DashboardSpec, value_name: str = "value",
              count_name: str = "n_assets") -> dict[str, DataFrame]:
    """All visuals of a spec as named DataFrames over one projection."""
    base = dataset(df, spec)
    out = {"dataset": base}
    if spec.tiles:
        out["tiles"] = kpi_tiles(base, spec.tiles)
    if spec.donut:
        out["donut"] = donut_data(base, spec.donut, count_name)
    if spec.bar:
        out["bar"] = bar_data(base, spec.bar, value_name)
    return out


# The fleet health dashboard: four tiles, status donut, mean score by type and status.
FLEET_SPEC = DashboardSpec(
    columns=("equipment_id", "equipment_name", "equipment_type", "location", "status",
             "criticality", "health_score", "critical_sensors", "warning_sensors"),
    tiles=(Tile("Assets", "equipment_id", "DISTINCT_COUNT"),
           Tile("Critical", "equipment_id", "DISTINCT_COUNT", ("status", "CRITICAL")),
           Tile("Warning", "equipment_id", "DISTINCT_COUNT", ("status", "WARNING")),
           Tile("Avg health", "health_score", "AVERAGE")),
    donut=Donut("status", "equipment_id"),
    bar=Bar("equipment_type", "health_score", "AVERAGE", color="status"))

# The remaining-life dashboard: four tiles, risk donut, mean days by type and risk.
RUL_SPEC = DashboardSpec(
    columns=("equipment_id", "equipment_name", "equipment_type", "status", "health_score",
             "predicted_days_to_failure", "failure_risk", "failure_count"),
    tiles=(Tile("Assets", "equipment_id", "DISTINCT_COUNT"),
           Tile("Imminent", "equipment_id", "DISTINCT_COUNT", ("failure_risk", "IMMINENT")),
           Tile("Avg days to failure", "predicted_days_to_failure", "AVERAGE"),
           Tile("Avg health", "health_score", "AVERAGE")),
    donut=Donut("failure_risk", "equipment_id"),
    bar=Bar("equipment_type", "predicted_days_to_failure", "AVERAGE", color="failure_risk"))
