"""Report figures: KPI rows, distributions, top-k lists, full listings, headline.

Every figure is one aggregate or one ordered selection over the curated
tables; nothing is collected to the driver to be summarised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.operators.frames import scalar_fields, union_tables, with_scalars
from fleethealth.operators.keys import with_ordinal


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-task top-k; numbering the at most n
    surviving rows needs no more than one small task.
    """
    picked = df.orderBy(*order).limit(n)
    return picked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def listing(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Every row with its 1-based position in a total order (distributed numbering)."""
    return with_ordinal(df, order, name=position_col, start=1)


def distribution(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Count and share per non-NULL value; shares are of the non-NULL rows."""
    g = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())  # one row per value: small
    return g.select(column, count_name, (F.col(count_name) / total).alias("share"))


# ---- alerts -----------------------------------------------------------------------------

def nearest_breaches(alerts: DataFrame, n: int = 15) -> DataFrame:
    """Rising alerts with known hours, soonest (or already past) first."""
    rising = alerts.filter((F.col("trend_direction") == "INCREASING")
                           & F.col("hours_to_breach_estimate").isNotNull())
    t = top_k(rising, [F.asc("hours_to_breach_estimate"), F.asc("equipment_id"),
                       F.asc("sensor_type")], n)
    return t.select("rank", "equipment_id", "equipment_name", "sensor_type", "current_value",
                    "threshold_high", "hours_to_breach_estimate")


def alert_kpis(alerts: DataFrame) -> DataFrame:
    """Active, already breached, rising, and rising with under six hours left."""
    h = F.col("hours_to_breach_estimate")
    inc = F.col("trend_direction") == "INCREASING"
    return alerts.agg(
        F.count(F.lit(1)).alias("active_alerts"),
        F.count_if(h < 0).alias("already_breached"),
        F.count_if(inc).alias("increasing"),
        F.count_if(inc & h.isNotNull() & (h < 6)).alias("breach_within_6h"))


def overview_kpis(fleet: DataFrame, alerts: DataFrame) -> DataFrame:
    """Fleet overview: assets, status counts, mean score, breached and within 6 h."""
    s = F.col("status")
    f = fleet.agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(s == "CRITICAL").alias("critical"),
        F.count_if(s == "WARNING").alias("warning"),
        F.count_if(s == "OFFLINE").alias("offline"),
        F.avg(F.col("health_score").cast("double")).alias("avg_health_score"))
    h = F.col("hours_to_breach_estimate")
    a = alerts.agg(
        F.count_if(h < 0).alias("breached"),
        F.count_if((F.col("trend_direction") == "INCREASING") & (h > 0) & (h < 6))
         .alias("within_6h"))
    return with_scalars(f, a)


def fleet_headline(fleet: DataFrame, alerts: DataFrame, schedule: DataFrame) -> DataFrame:
    """The single most urgent fleet message, or no row.

    The hero is the weakest CRITICAL or OFFLINE asset (ties to the smaller id).
    Its alert is the most negative one (EXCEEDED) if any is breached, else the
    one with the fewest hours, unknown last (APPROACHING, unknown shown as 6).
    """
    hero_pick = fleet.filter(F.col("status").isin("CRITICAL", "OFFLINE")).agg(
        F.min(F.struct(F.col("health_score").isNull().alias("_n"), "health_score",
                       "equipment_id", "equipment_name")).alias("h"))
    hero = hero_pick.scalar()
    hrs = F.col("hours_to_breach_estimate")
    # One pass over the alerts: the hero's most urgent alert and the fleet totals together.
    mine = F.col("equipment_id") == hero.getField("equipment_id")
    agg = alerts.agg(
        F.min(F.when(mine, F.struct(hrs.isNull().alias("_n"), hrs.alias("hours"),
                                    F.col("sensor_type"), F.col("current_value"),
                                    F.col("threshold_high")))).alias("a"),
        F.count_if(hrs < 0).alias("breached_total"),
        F.count_if((F.col("trend_direction") == "INCREASING") & (hrs > 0) & (hrs < 6))
         .alias("within_6h"))
    picked = agg.filter(F.col("a").isNotNull()).select(
        hero.getField("equipment_id").alias("equipment_id"),
        hero.getField("equipment_name").alias("equipment_name"),
        hero.getField("health_score").alias("health_score"),
        F.col("a.sensor_type").alias("sensor_type"),
        F.col("a.current_value").alias("current_value"),
        F.col("a.threshold_high").alias("threshold_high"),
        F.when(F.col("a.hours") < 0, "EXCEEDED").otherwise("APPROACHING").alias("kind"),
        F.coalesce(F.col("a.hours"), F.lit(6.0)).alias("hours"),
        "breached_total", "within_6h")
    cost = schedule.agg(F.sum("cost_usd").cast("decimal(20,2)").alias("backlog_cost"))
    return with_scalars(picked, cost)


def alert_listing(alerts: DataFrame) -> DataFrame:
    """All alerts, soonest breach first, unknown hours last."""
    cols = ["equipment_id", "equipment_name", "equipment_type", "sensor_type", "current_value",
            "threshold_high", "threshold_low", "trend_direction", "hours_to_breach_estimate",
            "pct_to_threshold"]
    out = listing(alerts.select(*cols), [F.asc_nulls_last("hours_to_breach_estimate"),
                                         F.asc("equipment_id"), F.asc("sensor_type")])
    return out.select("position", *cols)


# ---- fleet ------------------------------------------------------------------------------

def worst_assets(fleet: DataFrame, n: int = 20) -> DataFrame:
    t = top_k(fleet, [F.asc_nulls_last("health_score"), F.asc("equipment_id")], n)
    return t.select("rank", "equipment_id", "equipment_name", "status", "health_score")


def dispatch_candidates(fleet: DataFrame, statuses: Sequence[str] = ("CRITICAL", "WARNING"),
                        n: int = 30) -> DataFrame:
    """Lowest-scoring assets of the given statuses, with a pick-list label."""
    c = fleet.filter(F.col("status").isin(*statuses))
    t = top_k(c, [F.asc_nulls_last("health_score"), F.asc("equipment_id")], n)
    label = F.concat(F.col("equipment_id"), F.lit(" - "), F.col("equipment_name"), F.lit(" ("),
                     F.col("status"), F.lit(", health "),
                     F.col("health_score").cast("decimal(10,1)").cast("string"), F.lit(")"))
    return t.select("rank", "equipment_id", "equipment_name", "status", "criticality",
                    "health_score", label.alias("label"))


def health_by_type(fleet: DataFrame) -> DataFrame:
    """Mean health score and asset count per equipment type as stored."""
    g = fleet.filter(F.col("equipment_type").isNotNull()).groupBy("equipment_type").agg(
        F.avg(F.col("health_score").cast("double")).alias("avg_health_score"),
        F.count(F.lit(1)).alias("n_assets"))
    return g.orderBy("avg_health_score", "equipment_type")


# ---- schedule ---------------------------------------------------------------------------

def most_overdue(schedule: DataFrame, n: int = 30) -> DataFrame:
    late = schedule.filter(F.col("days_overdue") > 0)
    t = top_k(late, [F.desc("days_overdue"), F.asc("wo_id")], n)
    return t.select("rank", "wo_id", "equipment_name", "wo_type", "priority", "days_overdue",
                    "cost_usd", "description")


def backlog_kpis(schedule: DataFrame) -> DataFrame:
    """Active and overdue orders, overdue share and mean lateness, cost of all active."""
    d = F.col("days_overdue")
    a = schedule.agg(
        F.count(F.lit(1)).alias("active_orders"),
        F.count_if(d > 0).alias("overdue_orders"),
        F.avg(F.when(d > 0, d.cast("double"))).alias("avg_days_overdue"),
        F.sum("cost_usd").cast("decimal(20,2)").alias("total_cost"))
    return a.select(
        "active_orders", "overdue_orders",
        F.try_divide(F.lit(100.0) * F.col("overdue_orders"), F.col("active_orders"))
         .alias("overdue_pct"),
        "avg_days_overdue",
        F.coalesce(F.col("avg_days_overdue") > 150, F.lit(False)).alias("six_months_behind"),
        "total_cost")


def backlog_by_line(schedule: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Active and overdue orders, cost and worst lateness per plant and line."""
    place = hierarchy.dropDuplicates(["equipment_id"]).select(
        "equipment_id", "plant_name", "production_line")
    j = schedule.join(place, "equipment_id")
    d = F.col("days_overdue")
    return j.groupBy("plant_name", "production_line").agg(
        F.count(F.lit(1)).alias("active_orders"),
        F.count_if(d > 0).alias("overdue_orders"),
        F.sum("cost_usd").cast("decimal(20,2)").alias("total_cost"),
        F.max(d).alias("max_days_overdue"))


# ---- remaining life ---------------------------------------------------------------------

def rul_kpis(predictions: DataFrame) -> DataFrame:
    r = F.col("failure_risk")
    return predictions.agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(r == "IMMINENT").alias("imminent"),
        F.count_if(r == "SOON").alias("soon"),
        F.avg(F.col("predicted_days_to_failure").cast("double")).alias("avg_days_to_failure"))


def prediction_listing(predictions: DataFrame) -> DataFrame:
    cols = ["equipment_id", "equipment_name", "equipment_type", "status", "health_score",
            "predicted_days_to_failure", "failure_risk", "failure_count"]
    out = listing(predictions.select(*cols),
                  [F.asc_nulls_last("predicted_days_to_failure"), F.asc("equipment_id")])
    return out.select("position", *cols)


# ---- realtime ---------------------------------------------------------------------------

def latest_ingested(realtime: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most recently ingested realtime rows, as stored."""
    cols = realtime.columns
    t = top_k(realtime, [F.desc("ingested_at"), F.desc("reading_id"),
                         F.desc_nulls_last("equipment_id"), F.desc_nulls_last("timestamp")],
              n, rank_col="position")
    return t.select("position", *cols)


# ---- exposure -----------------------------------------------------------------------------

def asset_exposure(fleet: DataFrame, alerts: DataFrame, predictions: DataFrame, schedule: DataFrame,
                   failures: DataFrame) -> DataFrame:
    """Per asset of the fleet health table its breaches, failure risk, overdue work and costs.

    All five tables are put under each other, each with its own columns filled, and summed up once per
    asset. Unlike joins, this never multiplies an asset's alerts by its orders, and takes one shuffle.
    """
    hours, late = F.col("hours_to_breach_estimate"), F.col("days_overdue")
    facts = union_tables(
        fleet.select("equipment_id", "equipment_name", "status", "criticality", "health_score", F.lit(1).alias("_fleet")),
        alerts.select("equipment_id", "hours_to_breach_estimate"),
        predictions.select("equipment_id", "predicted_days_to_failure", "failure_risk"),
        schedule.select("equipment_id", F.lit(1).alias("_order"), "days_overdue", "cost_usd"),
        failures.select("equipment_id", "avg_failure_cost"))
    copied = ("equipment_name", "status", "criticality", "health_score")
    return facts.groupBy("equipment_id").agg(
        F.count("_fleet").alias("_fleet"), *[F.max(c).alias(c) for c in copied],
        F.count_if(hours < 0).alias("breached_sensors"), F.min(F.when(hours >= 0, hours)).alias("next_breach_hours"),
        F.max("predicted_days_to_failure").alias("predicted_days_to_failure"), F.max("failure_risk").alias("failure_risk"),
        F.count("_order").alias("active_orders"), F.count_if(late > 0).alias("overdue_orders"),
        F.coalesce(F.sum("cost_usd"), F.lit(0)).cast("decimal(20,2)").alias("backlog_cost"),
        F.max("avg_failure_cost").alias("avg_failure_cost")).where("_fleet > 0").drop("_fleet")
