"""What happened to assets over time: failures, repairs and the readings around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.functions import expressions as X
from fleethealth.operators.frames import scalar_fields, union_tables
from fleethealth.operators.hierarchy import hierarchy_once
from fleethealth.operators.intervals import join_within, totals_before
from fleethealth.operators.keys import number_within, with_ordinal, with_running_total
from fleethealth.operators.rul import PIVOT_COLUMNS
from fleethealth.sources.tables import registry

#: An alarm band is left only by more than this, so that rounding doesn't count.
BAND_MARGIN = 1e-9


def failures_once(failures: DataFrame) -> DataFrame:
    """Failures without repeated rows, which share a failure_id."""
    return failures.dropDuplicates(["failure_id"])


def training_history(equipment: DataFrame, readings_long: DataFrame, failures: DataFrame) -> DataFrame:
    """One training row per registered asset and day with readings, labelled with the days to its next failure.

    Sensors give the day's greatest value. Failure figures cover the failures before the day, and only
    ``days_to_failure`` looks at those on the day or later, so a model never learns from the future.
    Failures and readings are both reduced to one row per asset and day first, combined in the map tasks.
    What then comes together for one asset, to look back and ahead in time, is at most its days.
    """
    sensors = [F.max(F.when(F.col("sensor_type") == sensor, F.col("value"))).alias(name) for sensor, name in PIVOT_COLUMNS]
    days = readings_long.groupBy("equipment_id", F.to_date("reading_ts").alias("day")).agg(*sensors)
    broken = failures_once(failures).groupBy("equipment_id", F.to_date("failure_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_failures"), F.sum("downtime_hours").alias("_hours"), F.count("downtime_hours").alias("_timed"),
        F.sum("total_impact").alias("_cost"), F.count("total_impact").alias("_priced"))
    both = union_tables(days.withColumn("_read", F.lit(True)), broken.withColumn("_failed", F.col("day")))
    both = both.where(F.col("equipment_id").isNotNull()).withColumn("_n", F.unix_date("day"))

    asset = Window.partitionBy("equipment_id")
    past = asset.orderBy("_n").rangeBetween(Window.unboundedPreceding, -1)
    ahead = asset.orderBy(F.desc("_n")).rangeBetween(Window.unboundedPreceding, 0)
    seen = both.select(
        "equipment_id", "day", "_read", *[name for _, name in PIVOT_COLUMNS],
        *[F.sum(c).over(past).alias(c) for c in ("_failures", "_hours", "_timed", "_cost", "_priced")],
        F.max("_failed").over(past).alias("_last"), F.min("_failed").over(ahead).alias("_next")).where("_read")
    return seen.join(registry(equipment).select("equipment_id", "install_date"), "equipment_id").select(
        "equipment_id", "day", *[name for _, name in PIVOT_COLUMNS],
        F.datediff("day", "install_date").alias("equipment_age_days"),
        F.coalesce("_failures", F.lit(0)).alias("failure_count"),
        F.try_divide(F.col("_hours").cast("double"), F.col("_timed")).alias("avg_downtime"),
        F.try_divide(F.col("_cost").cast("double"), F.col("_priced")).alias("avg_failure_cost"),
        F.datediff("day", "_last").alias("days_since_last_failure"),
        F.datediff("_next", "day").alias("days_to_failure"))


def anomaly_lead_times(failures: DataFrame, scored: DataFrame, days: int = 7) -> DataFrame:
    """Per failure, the scored hours of the asset in the ``days`` before it and how early the first anomaly came.

    An hour counts if it begins at most ``days`` before the failure and has ended by then. Failures
    without any such hour can't be judged and give no row; without an anomaly, the lead is NULL.
    """
    asked = failures_once(failures).select("failure_id", "equipment_id", "failure_date", "failure_type")
    from_, to = F.timestamp_add("DAY", F.lit(-days), F.col("failure_date")), F.timestamp_add("HOUR", F.lit(-1), F.col("failure_date"))
    hours = scored.withColumnRenamed("series", "equipment_id")
    outside = F.greatest(F.col("y") - F.col("upper_bound"), F.col("lower_bound") - F.col("y")) > BAND_MARGIN
    first = F.min(F.when(outside, F.col("ds")))
    return (join_within(hours, "ds", asked, from_, to, "equipment_id", 24 * days)
            .groupBy("failure_id", "equipment_id", "failure_date", "failure_type")
            .agg(F.count(F.lit(1)).alias("scored_hours"), F.count_if(outside).alias("anomalous_hours"), first.alias("first_anomaly_ds"))
            .withColumn("lead_hours", X.hours_between("first_anomaly_ds", "failure_date")))


def repair_effect(work_orders: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Mean vibration of the asset in the ``days`` before and after each finished order.

    Orders need a reading with vibration on both sides; the moment of completion belongs to the time after.
    """
    done = F.col("completed_date")
    orders = (work_orders.where(done.isNotNull()).dropDuplicates(["wo_id"])
              .select("wo_id", "equipment_id", "wo_type", "completed_date"))
    measured = (readings.where(F.col("vibration_mm_s").isNotNull()).dropDuplicates(["reading_id"])
                .select("equipment_id", "timestamp", "vibration_mm_s"))
    # Totals up to the three moments that bound both sides; their differences are the sides.
    moment = F.explode(F.array(*[F.lit(n) for n in (-days, 0, days)])).alias("_day")
    moments = orders.select("*", moment).withColumn("_when", F.timestamp_add("DAY", F.col("_day"), done))
    upto = totals_before(measured, "timestamp", "vibration_mm_s", moments, "_when", "equipment_id")
    pick = lambda c, day: F.max(F.when(F.col("_day") == day, F.col(c)))
    side = lambda c, first, last: pick(c, last) - pick(c, first)
    (n_before, sum_before), (n_after, sum_after) = ([side(c, *ends) for c in ("n_before", "sum_before")] for ends in ((-days, 0), (0, days)))
    sides = (upto.groupBy("wo_id", "equipment_id", "wo_type", "completed_date")
             .agg(n_before.alias("readings_before"), n_after.alias("readings_after"),
                  F.try_divide(sum_before.cast("double"), n_before).alias("vibration_before"),
                  F.try_divide(sum_after.cast("double"), n_after).alias("vibration_after")))
    return (sides.where("readings_before > 0 AND readings_after > 0")
            .withColumn("after_pct", F.try_divide(100 * F.col("vibration_after"), F.col("vibration_before"))))


def predictive_savings(work_orders: DataFrame, failures: DataFrame, readings: DataFrame, equipment: DataFrame,
                       warned_days: int = 7, quiet_days: int = 30) -> DataFrame:
    """Per equipment type, what repairs made in time have saved: failures averted less the cost of the repairs.

    A finished order came in time if the asset's vibration was over its threshold in the ``warned_days``
    before it and the asset didn't fail in the ``quiet_days`` after it. However many such orders an asset had
    in one month, they averted one failure, at the mean cost of a failure of its type (of all types, where
    its own has none). Every type has a row.
    """
    done = F.col("completed_date")
    assets = registry(equipment).select("equipment_id", "equipment_type", "vibration_threshold")
    orders = work_orders.where(done.isNotNull()).dropDuplicates(["wo_id"]).select("wo_id", "equipment_id", "completed_date", "cost")
    over = (readings.join(assets, "equipment_id").where("vibration_mm_s > vibration_threshold").select("equipment_id", "timestamp"))
    def with_any(points: DataFrame, at: str, start: Column, end: Column) -> DataFrame:
        """Orders with a point from ``start`` to ``end``; both count, so the second total runs up to just after the end."""
        ends = orders.select("wo_id", "equipment_id", F.explode(F.array(start, F.timestamp_add("MICROSECOND", F.lit(1), end))).alias("_when"))
        upto = totals_before(points.select("equipment_id", at, F.lit(1).alias("_one")), at, "_one", ends, "_when", "equipment_id")
        return upto.groupBy("wo_id").agg((F.max("n_before") - F.min("n_before")).alias("n")).where("n > 0")

    warned = with_any(over, "timestamp", F.timestamp_add("DAY", F.lit(-warned_days), done), done)
    broken = with_any(failures, "failure_date", done, F.timestamp_add("DAY", F.lit(quiet_days), done))
    timely = (orders.join(warned.select("wo_id"), "wo_id", "left_semi").join(broken.select("wo_id"), "wo_id", "left_anti")
              .groupBy("equipment_id", F.trunc("completed_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("repairs"), F.sum("cost").alias("cost")))
    per_type = assets.join(timely, "equipment_id", "left").groupBy("equipment_type").agg(
        F.coalesce(F.sum("repairs"), F.lit(0)).alias("timely_repairs"), F.count("month").alias("failures_averted"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("repair_cost"))
    priced = failures_once(failures).where("total_impact IS NOT NULL")
    usual = priced.join(assets, "equipment_id").groupBy("equipment_type").agg(F.avg(F.col("total_impact").cast("double")).alias("_own"))
    overall = scalar_fields(priced.agg(F.avg(F.col("total_impact").cast("double")).alias("mean")))["mean"]
    averted = F.when(F.col("failures_averted") == 0, F.lit(0.0)).otherwise(F.col("failures_averted") * F.col("mean_failure_cost"))
    return (per_type.join(usual.withColumnRenamed("equipment_type", "_type"), F.col("equipment_type").eqNullSafe(F.col("_type")), "left")
            .withColumn("mean_failure_cost", F.coalesce("_own", overall))
            .select("equipment_type", "timely_repairs", "failures_averted", "mean_failure_cost", averted.alias("averted_cost"), "repair_cost",
                    (averted - F.col("repair_cost")).alias("net_savings")))


def repair_history(failures: DataFrame, work_orders: DataFrame, docs: DataFrame) -> DataFrame:
    """Failures, finished work orders and documents of each asset in one log, numbered from the newest.

    Events without an asset are left out. An asset with very many events is numbered by several tasks.
    """
    def events(rows: DataFrame, event: str, **columns: str) -> DataFrame:
        return rows.select("equipment_id", F.lit(event).alias("event"), *[F.expr(c).alias(k) for k, c in columns.items()])

    log = union_tables(
        events(failures_once(failures), "FAILURE", source_id="failure_id", event_at="failure_date", title="failure_type",
               details="description", cost="CAST(repair_cost AS DECIMAL(12,2))"),
        events(work_orders.where("completed_date IS NOT NULL").dropDuplicates(["wo_id"]), "WORK_ORDER", source_id="wo_id",
               event_at="completed_date", title="wo_type", details="description", cost="CAST(cost AS DECIMAL(12,2))"),
        events(docs, "NOTE", source_id="doc_id", event_at="coalesce(CAST(doc_date AS TIMESTAMP_NTZ), last_updated)", title="title",
               details="content", cost="CAST(NULL AS DECIMAL(12,2))")).where("equipment_id IS NOT NULL")
    numbered = number_within(log, ["equipment_id"], F.to_date("event_at"), [F.desc("event_at"), F.asc("event"), F.asc("source_id")])
    return numbered.select("equipment_id", "position", "event", "source_id", "event_at", "title", "details", "cost")


def downtime_costs(failures: DataFrame, equipment: DataFrame) -> DataFrame:
    """Failures, downtime and cost per equipment type and root cause, costliest first, with cumulative share.

    Failures of unknown assets count under a NULL type. Shares are NULL if nothing has a cost.
    """
    types = registry(equipment).select("equipment_id", "equipment_type")
    causes = (failures_once(failures).join(types, "equipment_id", "left").groupBy("equipment_type", "root_cause")
              .agg(F.count(F.lit(1)).alias("failures"), F.coalesce(F.sum("downtime_hours"), F.lit(0)).alias("downtime_hours"),
                   F.coalesce(F.sum("total_impact"), F.lit(0)).cast("decimal(22,2)").alias("total_impact")))
    ranked = with_ordinal(causes, [F.desc("total_impact"), F.asc_nulls_last("equipment_type"), F.asc_nulls_last("root_cause")],
                          "position", 1)
    summed = with_running_total(ranked, "total_impact", "impact_so_far")
    total = scalar_fields(ranked.agg(F.sum("total_impact").cast("double").alias("total")))["total"]
    share = lambda c: F.try_divide(100 * F.col(c).cast("double"), total)
    return summed.select("position", "equipment_type", "root_cause", "failures", "downtime_hours", "total_impact",
                         share("total_impact").alias("pct_of_total"), share("impact_so_far").alias("cumulative_pct"))


def reliability_by_line(hierarchy: DataFrame, failures: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Time between failures, repair time and availability per production line in the ``days`` before ``as_of``.

    Rates are over the time at risk, that of all assets of a line, so a line without failures has a row too.
    """
    end = X.as_of_literal(as_of)
    when = F.col("failure_date")
    per_asset = (failures_once(failures).where((when >= F.timestamp_add("DAY", F.lit(-days), end)) & (when < end))
                 .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("failures"), F.sum("downtime_hours").alias("hours"),
                                              F.count("downtime_hours").alias("repairs")))
    lines = (hierarchy_once(hierarchy).join(per_asset, "equipment_id", "left").groupBy("plant_name", "production_line")
             .agg(F.count(F.lit(1)).alias("n_assets"), F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"),
                  F.coalesce(F.sum("hours"), F.lit(0)).alias("downtime_hours"), F.sum("repairs").alias("_repairs")))
    total = (F.col("n_assets") * F.lit(24 * days)).cast("double")
    up = total - F.col("downtime_hours")
    return lines.select("plant_name", "production_line", "n_assets", "failures", "downtime_hours",
                        F.try_divide(up, F.col("failures")).alias("mtbf_hours"),
                        F.try_divide(F.col("downtime_hours").cast("double"), F.col("_repairs")).alias("mttr_hours"),
                        (100 * up / total).alias("availability_pct"))
