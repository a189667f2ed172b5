"""DuckDB reference SQL for the jobs, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (``equipment``, ``readings_long``, ...). Shared common
table expressions are composed into the per-job constants below. The SQL is a
second, independent statement of what each job returns; it is not used to
run the jobs.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-04-01 00:00:00'"
SENSORS = "('vibration_mm_s', 'temperature_c', 'pressure_bar', 'current_a', 'rpm')"

# ---- shared building blocks ---------------------------------------------------------------

REG = "reg AS (SELECT DISTINCT * FROM equipment)"

EQUIPMENT_HEALTH_CTE = f"""{REG},
latest AS (
  SELECT * FROM sensor_readings
  WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY equipment_id
                             ORDER BY "timestamp" DESC, reading_id DESC) = 1),
eh_base AS (
  SELECT g.equipment_id, g.equipment_name, g.equipment_type, g.criticality, g.location,
         l.vibration_mm_s AS current_vibration, g.vibration_threshold,
         l.temperature_c AS current_temperature, g.temperature_threshold,
         l.pressure_bar AS current_pressure, g.pressure_threshold,
         CAST(l.vibration_mm_s / NULLIF(g.vibration_threshold, 0) AS DECIMAL(38,12)) AS rv,
         CAST(abs(l.temperature_c) / NULLIF(abs(g.temperature_threshold), 0)
              AS DECIMAL(38,12)) AS rt
  FROM reg g JOIN latest l USING (equipment_id)),
eh AS (
  SELECT equipment_id, equipment_name, equipment_type, criticality, location,
         current_vibration, vibration_threshold, current_temperature, temperature_threshold,
         current_pressure, pressure_threshold,
         CASE WHEN coalesce(current_vibration > 0.9 * vibration_threshold, false)
                OR coalesce(current_temperature > 0.9 * temperature_threshold, false)
              THEN 'WARNING'
              WHEN coalesce(current_vibration > vibration_threshold, false) THEN 'CRITICAL'
              ELSE 'HEALTHY' END AS health_status,
         CASE WHEN rv IS NULL OR rt IS NULL THEN NULL
              ELSE CAST(round(100 * (1 - greatest(rv, rt)), 1) AS DOUBLE) END
           AS health_score_pct
  FROM eh_base)"""

STATE_CTE = f"""bands AS (
  SELECT sensor_type, arg_min(alarm_low, pref) AS alarm_low,
         arg_min(alarm_high, pref) AS alarm_high
  FROM (SELECT CASE WHEN property_name = 'oil_pressure_bar' THEN 'pressure_bar'
                    ELSE property_name END AS sensor_type,
               CASE WHEN property_name = 'oil_pressure_bar' THEN 1 ELSE 0 END AS pref,
               alarm_low, alarm_high
        FROM sensor_limits)
  WHERE sensor_type IN {SENSORS}
  GROUP BY sensor_type),
rl AS (
  SELECT DISTINCT * FROM readings_long
  WHERE equipment_id IS NOT NULL AND value IS NOT NULL AND sensor_type IN {SENSORS}),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id, sensor_type
                               ORDER BY reading_ts DESC, reading_id DESC) AS rn
  FROM rl QUALIFY rn <= 6),
pts AS (
  SELECT *, (epoch_us(reading_ts) - epoch_us(max(reading_ts) OVER (
               PARTITION BY equipment_id, sensor_type))) / 3.6e9 AS x
  FROM recent),
st_agg AS (
  SELECT equipment_id, sensor_type,
         max(value) FILTER (WHERE rn = 1) AS cur,
         max(reading_ts) FILTER (WHERE rn = 1) AS reading_ts,
         CAST(count(*) AS INTEGER) AS n_points,
         CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL
              ELSE regr_slope(CAST(value AS DOUBLE), x) END AS slope_per_hour
  FROM pts GROUP BY equipment_id, sensor_type),
state AS (
  SELECT a.equipment_id, a.sensor_type, CAST(a.cur AS DOUBLE) AS current_value,
         a.reading_ts, a.n_points, a.slope_per_hour,
         CASE WHEN a.slope_per_hour > 0.0002 * CAST(b.alarm_high - b.alarm_low AS DOUBLE)
                THEN 'INCREASING'
              WHEN a.slope_per_hour < -0.0002 * CAST(b.alarm_high - b.alarm_low AS DOUBLE)
                THEN 'DECREASING'
              ELSE 'STABLE' END AS trend,
         CASE WHEN a.cur > b.alarm_high OR a.cur < b.alarm_low THEN 'CRITICAL'
              WHEN a.cur > b.alarm_high - 0.1 * abs(b.alarm_high)
                OR a.cur < b.alarm_low + 0.1 * abs(b.alarm_low) THEN 'WARNING'
              ELSE 'OK' END AS level,
         CAST(b.alarm_low AS DOUBLE) AS alarm_low, CAST(b.alarm_high AS DOUBLE) AS alarm_high,
         a.cur AS cur_dec, b.alarm_low AS lo_dec, b.alarm_high AS hi_dec
  FROM st_agg a LEFT JOIN bands b USING (sensor_type))"""

FLEET_CTE = f"""{REG},
{STATE_CTE},
fh AS (
  SELECT g.equipment_id, g.equipment_name, g.equipment_type, g.location, g.status,
         g.criticality,
         CAST(greatest(0, 100 - 20 * c.critical_sensors - 10 * c.warning_sensors) AS INTEGER)
           AS health_score,
         c.critical_sensors, c.warning_sensors, g.last_service_date AS last_maintenance
  FROM reg g JOIN (
    SELECT equipment_id,
           CAST(count(*) FILTER (WHERE level = 'CRITICAL') AS INTEGER) AS critical_sensors,
           CAST(count(*) FILTER (WHERE level = 'WARNING') AS INTEGER) AS warning_sensors
    FROM state GROUP BY equipment_id) c USING (equipment_id))"""

ALERTS_CTE = f"""{FLEET_CTE},
al_base AS (
  SELECT s.*, g.equipment_name, g.equipment_type,
         s.hi_dec - s.cur_dec AS up_m, s.cur_dec - s.lo_dec AS low_m
  FROM state s JOIN reg g USING (equipment_id)
  WHERE s.level <> 'OK'),
alerts AS (
  SELECT equipment_id, equipment_name, equipment_type, sensor_type, current_value,
         alarm_high AS threshold_high, alarm_low AS threshold_low, trend AS trend_direction,
         CASE WHEN slope_per_hour IS NULL OR slope_per_hour = 0 THEN NULL
              WHEN least(up_m, low_m) < 0
                OR (trend = 'INCREASING' AND up_m <= low_m)
                OR (trend = 'DECREASING' AND low_m < up_m)
              THEN CAST(least(up_m, low_m) AS DOUBLE) / abs(slope_per_hour)
              ELSE NULL END AS hours_to_breach_estimate,
         CASE WHEN hi_dec = 0 THEN NULL
              ELSE CAST(round(CAST(100 * cur_dec / hi_dec AS DECIMAL(38,12)), 1) AS DOUBLE)
         END AS pct_to_threshold
  FROM al_base)"""

SCHEDULE_CTE = f"""{REG},
sched AS (
  SELECT w.wo_id, w.equipment_id, g.equipment_name, w.wo_type, w.priority, w.scheduled_date,
         w.status AS wo_status,
         CAST(date_diff('day', CAST(w.scheduled_date AS DATE), CAST({AS_OF} AS DATE))
              AS BIGINT) AS days_overdue,
         w.cost AS cost_usd, w.description
  FROM (SELECT DISTINCT * FROM work_orders
        WHERE status IN ('OPEN', 'IN_PROGRESS', 'OVERDUE')) w
  JOIN reg g USING (equipment_id))"""

PIVOT_SELECT = """SELECT equipment_id,
         {agg}(value) FILTER (WHERE sensor_type = 'vibration_mm_s') AS vibration,
         {agg}(value) FILTER (WHERE sensor_type = 'temperature_c') AS temperature,
         {agg}(value) FILTER (WHERE sensor_type = 'pressure_bar') AS pressure,
         {agg}(value) FILTER (WHERE sensor_type = 'current_a') AS current_a,
         {agg}(value) FILTER (WHERE sensor_type = 'rpm') AS rpm,
         max(reading_ts) AS last_reading_ts
  FROM readings_long WHERE equipment_id IS NOT NULL GROUP BY equipment_id"""

FAILURE_STATS_CTE = f"""fstats AS (
  SELECT equipment_id, count(*) AS failure_count,
         avg(CAST(downtime_hours AS DOUBLE)) AS avg_downtime,
         CAST(avg(total_impact) AS DOUBLE) AS avg_failure_cost,
         max(failure_date) AS last_failure_date,
         CAST(date_diff('day', CAST(max(failure_date) AS DATE), CAST({AS_OF} AS DATE))
              AS INTEGER) AS days_since_last_failure
  FROM (SELECT DISTINCT * FROM failure_history WHERE equipment_id IS NOT NULL)
  GROUP BY equipment_id)"""

FEATURES_CTE = f"""{FAILURE_STATS_CTE},
piv AS ({PIVOT_SELECT.format(agg='max')}),
feats AS (
  SELECT p.equipment_id,
         coalesce(CAST(p.vibration AS DOUBLE), 0.0) AS vibration,
         coalesce(CAST(p.temperature AS DOUBLE), 0.0) AS temperature,
         coalesce(CAST(p.pressure AS DOUBLE), 0.0) AS pressure,
         coalesce(CAST(p.current_a AS DOUBLE), 0.0) AS current_a,
         coalesce(CAST(p.rpm AS DOUBLE), 0.0) AS rpm,
         CAST(date_diff('day', g.install_date, CAST({AS_OF} AS DATE)) AS INTEGER)
           AS equipment_age_days,
         CAST(date_diff('day', g.last_service_date, CAST({AS_OF} AS DATE)) AS INTEGER)
           AS days_since_maintenance,
         CAST(coalesce(f.failure_count, 0) AS BIGINT) AS failure_count,
         coalesce(f.avg_downtime, 0.0) AS avg_downtime,
         coalesce(f.avg_failure_cost, 0.0) AS avg_failure_cost,
         CAST(coalesce(f.days_since_last_failure, 365) AS INTEGER) AS days_since_last_failure
  FROM piv p JOIN reg g USING (equipment_id) LEFT JOIN fstats f USING (equipment_id))"""

PREDICTIONS_CTE = f"""{FLEET_CTE},
{FEATURES_CTE},
pred AS (
  SELECT x.equipment_id, h.equipment_name, h.equipment_type, h.status, h.health_score,
         x.vibration, x.temperature, x.pressure, x.current_a, x.failure_count,
         CAST(round(least(greatest(
           CAST(x.days_since_last_failure AS DECIMAL(12,1))
           - CASE h.status WHEN 'CRITICAL' THEN 150 WHEN 'OFFLINE' THEN 170
                           WHEN 'WARNING' THEN 80 ELSE 0 END
           + 1.5 * (h.health_score - 50), 5), 365), 0) AS INTEGER)
           AS predicted_days_to_failure,
         {AS_OF} AS prediction_ts
  FROM feats x JOIN fh h USING (equipment_id)),
preds AS (
  SELECT *, CASE WHEN predicted_days_to_failure <= 7 THEN 'IMMINENT'
                 WHEN predicted_days_to_failure <= 30 THEN 'SOON'
                 WHEN predicted_days_to_failure <= 90 THEN 'MONITOR'
                 ELSE 'HEALTHY' END AS failure_risk
  FROM pred)"""

PRED_COLS = """equipment_id, equipment_name, equipment_type, status, health_score, vibration,
  temperature, pressure, current_a, failure_count, predicted_days_to_failure, failure_risk,
  prediction_ts"""

BY_LINE_CTE = f"""{FLEET_CTE},
ph AS (SELECT DISTINCT * FROM plant_hierarchy),
by_line AS (
  SELECT p.plant_name, p.production_line, p.equipment_id, p.equipment_type, p.asset_name,
         h.equipment_name, h.health_score, h.status, h.criticality, h.critical_sensors,
         h.warning_sensors, h.last_maintenance
  FROM ph p JOIN fh h USING (equipment_id))"""

def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


def _dist(cte: str, src: str, col: str, count_name: str) -> str:
    return _with(cte, f"""SELECT {col}, count(*) AS {count_name},
  count(*) / sum(count(*)) OVER () AS share
FROM {src} WHERE {col} IS NOT NULL GROUP BY {col}""")


# ---- curated tables -----------------------------------------------------------------------

EQUIPMENT_HEALTH = _with(EQUIPMENT_HEALTH_CTE, "SELECT * FROM eh")

SENSOR_STATE = _with(STATE_CTE, """SELECT equipment_id, sensor_type, current_value, reading_ts,
  n_points, slope_per_hour, trend, level, alarm_low, alarm_high FROM state""")

FLEET_HEALTH = _with(FLEET_CTE, "SELECT * FROM fh")

BREACH_ALERTS = _with(ALERTS_CTE, "SELECT * FROM alerts")

MAINTENANCE_SCHEDULE = _with(SCHEDULE_CTE, "SELECT * FROM sched")

# ---- alerts -------------------------------------------------------------------------------

NEAREST_BREACHES = _with(ALERTS_CTE, """SELECT CAST(row_number() OVER (
    ORDER BY hours_to_breach_estimate, equipment_id, sensor_type) AS INTEGER) AS rank,
  equipment_id, equipment_name, sensor_type, current_value, threshold_high,
  hours_to_breach_estimate
FROM alerts
WHERE trend_direction = 'INCREASING' AND hours_to_breach_estimate IS NOT NULL
ORDER BY rank LIMIT 15""")

ALERT_KPIS = _with(ALERTS_CTE, """SELECT count(*) AS active_alerts,
  count(*) FILTER (WHERE hours_to_breach_estimate < 0) AS already_breached,
  count(*) FILTER (WHERE trend_direction = 'INCREASING') AS increasing,
  count(*) FILTER (WHERE trend_direction = 'INCREASING'
                   AND hours_to_breach_estimate < 6) AS breach_within_6h
FROM alerts""")

OVERVIEW_KPIS = _with(ALERTS_CTE, """SELECT f.*, a.* FROM (
  SELECT count(*) AS assets,
    count(*) FILTER (WHERE status = 'CRITICAL') AS critical,
    count(*) FILTER (WHERE status = 'WARNING') AS warning,
    count(*) FILTER (WHERE status = 'OFFLINE') AS offline,
    avg(CAST(health_score AS DOUBLE)) AS avg_health_score FROM fh) f,
  (SELECT count(*) FILTER (WHERE hours_to_breach_estimate < 0) AS breached,
    count(*) FILTER (WHERE trend_direction = 'INCREASING' AND hours_to_breach_estimate > 0
                     AND hours_to_breach_estimate < 6) AS within_6h FROM alerts) a""")

_SCHED_ONLY = SCHEDULE_CTE.split(",\n", 1)[1]

FLEET_HEADLINE = _with(ALERTS_CTE + ",\n" + _SCHED_ONLY, """,
hero AS (
  SELECT equipment_id, equipment_name, health_score FROM fh
  WHERE status IN ('CRITICAL', 'OFFLINE')
  ORDER BY health_score NULLS LAST, equipment_id LIMIT 1),
pick AS (
  SELECT a.* FROM alerts a JOIN hero USING (equipment_id)
  ORDER BY a.hours_to_breach_estimate NULLS LAST, a.sensor_type LIMIT 1)
SELECT h.equipment_id, h.equipment_name, h.health_score, p.sensor_type, p.current_value,
  p.threshold_high,
  CASE WHEN p.hours_to_breach_estimate < 0 THEN 'EXCEEDED' ELSE 'APPROACHING' END AS kind,
  coalesce(p.hours_to_breach_estimate, 6.0) AS hours,
  (SELECT count(*) FROM alerts WHERE hours_to_breach_estimate < 0) AS breached_total,
  (SELECT count(*) FROM alerts WHERE trend_direction = 'INCREASING'
     AND hours_to_breach_estimate > 0 AND hours_to_breach_estimate < 6) AS within_6h,
  (SELECT CAST(sum(cost_usd) AS DECIMAL(20,2)) FROM sched) AS backlog_cost
FROM hero h JOIN pick p USING (equipment_id)""")

ALERT_LISTING = _with(ALERTS_CTE, """SELECT row_number() OVER (
    ORDER BY hours_to_breach_estimate NULLS LAST, equipment_id, sensor_type) AS position,
  equipment_id, equipment_name, equipment_type, sensor_type, current_value, threshold_high,
  threshold_low, trend_direction, hours_to_breach_estimate, pct_to_threshold
FROM alerts""")

CRITICAL_EQUIPMENT = _with(FLEET_CTE, """SELECT equipment_id, equipment_name, status,
  health_score FROM fh
WHERE health_score < 20 AND status IN ('CRITICAL', 'OFFLINE')""")

CRITICAL_ALERT = _with(FLEET_CTE, """, crit AS (
  SELECT * FROM fh WHERE health_score < 20 AND status IN ('CRITICAL', 'OFFLINE'))
SELECT 'CRITICAL: Equipment Health Alert' AS subject,
  coalesce(string_agg(equipment_name || ' (health ' || CAST(health_score AS INTEGER) || ', '
                      || status || ')', ', ' ORDER BY health_score, equipment_id), '')
    AS message,
  count(*) AS n_assets
FROM crit HAVING count(*) > 0""")

WATCHLIST_ALERTS = _with(REG, """SELECT g.equipment_id, g.equipment_name, g.equipment_type,
  g.criticality, w.alert_type, w.current_value,
  CAST(CASE w.alert_type WHEN 'VIBRATION' THEN g.vibration_threshold
                         WHEN 'TEMPERATURE' THEN g.temperature_threshold END
       AS DECIMAL(5,2)) AS threshold_value,
  w.trend, w.hours_to_breach
FROM reg g JOIN (VALUES
  ('CRANE-0000007', 'VIBRATION', CAST(5.6 AS DECIMAL(4,1)), 'INCREASING', 26),
  ('REEF-0000012', 'TEMPERATURE', CAST(-15.8 AS DECIMAL(4,1)), 'INCREASING', 57))
  w(equipment_id, alert_type, current_value, trend, hours_to_breach) USING (equipment_id)""")

# ---- fleet reports ------------------------------------------------------------------------

ASSET_STATUS_DISTRIBUTION = _dist(FLEET_CTE, "fh", "status", "n_assets")

WORST_ASSETS = _with(FLEET_CTE, """SELECT CAST(row_number() OVER (
    ORDER BY health_score NULLS LAST, equipment_id) AS INTEGER) AS rank,
  equipment_id, equipment_name, status, health_score
FROM fh ORDER BY rank LIMIT 20""")

DISPATCH_CANDIDATES = _with(FLEET_CTE, """SELECT CAST(row_number() OVER (
    ORDER BY health_score NULLS LAST, equipment_id) AS INTEGER) AS rank,
  equipment_id, equipment_name, status, criticality, health_score,
  equipment_id || ' - ' || equipment_name || ' (' || status || ', health '
    || CAST(CAST(health_score AS DECIMAL(10,1)) AS VARCHAR) || ')' AS label
FROM fh WHERE status IN ('CRITICAL', 'WARNING') ORDER BY rank LIMIT 30""")

HEALTH_BY_TYPE = _with(FLEET_CTE, """SELECT equipment_type,
  avg(CAST(health_score AS DOUBLE)) AS avg_health_score, count(*) AS n_assets
FROM fh WHERE equipment_type IS NOT NULL GROUP BY equipment_type""")

_TILE = """SELECT * FROM (VALUES
  (0, '{l0}', (SELECT CAST(count(DISTINCT equipment_id) AS DOUBLE) FROM {src})),
  (1, '{l1}', (SELECT CAST(count(DISTINCT equipment_id) AS DOUBLE) FROM {src}
               WHERE {c1} = '{v1}')),
  (2, '{l2}', (SELECT {m2} FROM {src})),
  (3, '{l3}', (SELECT {m3} FROM {src}))) t(i, tile, value)"""

FLEET_KPI_TILES = _with(FLEET_CTE, "SELECT tile, value FROM (" + _TILE.format(
    src="fh", l0="Assets", l1="Critical", c1="status", v1="CRITICAL", l2="Warning",
    m2="CAST(count(DISTINCT equipment_id) FILTER (WHERE status = 'WARNING') AS DOUBLE)",
    l3="Avg health", m3="avg(CAST(health_score AS DOUBLE))") + ") ORDER BY i")

FLEET_STATUS_DONUT = _with(FLEET_CTE, """SELECT status, n_assets,
  100.0 * n_assets / sum(n_assets) OVER () AS pct
FROM (SELECT status, count(DISTINCT equipment_id) AS n_assets FROM fh
      WHERE status IS NOT NULL GROUP BY status)
ORDER BY n_assets DESC, status LIMIT 10""")

FLEET_SCORE_BARS = _with(FLEET_CTE, """, base AS (
  SELECT * FROM fh WHERE equipment_type IS NOT NULL AND status IS NOT NULL),
keep AS (
  SELECT equipment_type FROM base GROUP BY equipment_type
  ORDER BY avg(CAST(health_score AS DOUBLE)) DESC NULLS LAST, equipment_type LIMIT 20)
SELECT equipment_type, status, avg(CAST(health_score AS DOUBLE)) AS avg_health_score
FROM base WHERE equipment_type IN (SELECT equipment_type FROM keep)
GROUP BY equipment_type, status""")

# ---- business questions -------------------------------------------------------------------

LOWEST_HEALTH_EQUIPMENT = _with(EQUIPMENT_HEALTH_CTE, """SELECT equipment_id, equipment_name,
  equipment_type, criticality, health_status, health_score_pct AS health_score,
  current_vibration AS vibration, current_temperature AS temperature
FROM eh WHERE health_score_pct = (SELECT min(health_score_pct) FROM eh)""")

OVERDUE_ORDER_COUNT = _with(SCHEDULE_CTE,
                            "SELECT count(*) AS overdue_orders FROM sched WHERE days_overdue > 0")

ACTIVE_ALERT_COUNT = _with(ALERTS_CTE, "SELECT count(*) AS active_alerts FROM alerts")

# ---- schedule reports ---------------------------------------------------------------------

MOST_OVERDUE_ORDERS = _with(SCHEDULE_CTE, """SELECT CAST(row_number() OVER (
    ORDER BY days_overdue DESC, wo_id) AS INTEGER) AS rank,
  wo_id, equipment_name, wo_type, priority, days_overdue, cost_usd, description
FROM sched WHERE days_overdue > 0 ORDER BY rank LIMIT 30""")

BACKLOG_KPIS = _with(SCHEDULE_CTE, """SELECT active_orders, overdue_orders,
  CASE WHEN active_orders = 0 THEN NULL ELSE 100.0 * overdue_orders / active_orders END
    AS overdue_pct,
  avg_days_overdue, coalesce(avg_days_overdue > 150, false) AS six_months_behind, total_cost
FROM (SELECT count(*) AS active_orders,
        count(*) FILTER (WHERE days_overdue > 0) AS overdue_orders,
        avg(CAST(days_overdue AS DOUBLE)) FILTER (WHERE days_overdue > 0) AS avg_days_overdue,
        CAST(sum(cost_usd) AS DECIMAL(20,2)) AS total_cost
      FROM sched)""")

ORDER_STATUS_DISTRIBUTION = _dist(SCHEDULE_CTE, "sched", "wo_status", "n_orders")

PRIORITY_DISTRIBUTION = _dist(SCHEDULE_CTE, "sched", "priority", "n_orders")

BACKLOG_BY_LINE = _with(SCHEDULE_CTE, """, ph AS (SELECT DISTINCT * FROM plant_hierarchy)
SELECT p.plant_name, p.production_line, count(*) AS active_orders,
  count(*) FILTER (WHERE s.days_overdue > 0) AS overdue_orders,
  CAST(sum(s.cost_usd) AS DECIMAL(20,2)) AS total_cost, max(s.days_overdue) AS max_days_overdue
FROM sched s JOIN ph p USING (equipment_id)
GROUP BY p.plant_name, p.production_line""")

# ---- remaining life -----------------------------------------------------------------------

SENSOR_PIVOT_MAX = PIVOT_SELECT.format(agg="max")

SENSOR_PIVOT_LATEST = """WITH lat AS (
  SELECT equipment_id, sensor_type, value FROM (SELECT DISTINCT * FROM readings_long)
  WHERE equipment_id IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY equipment_id, sensor_type
                             ORDER BY reading_ts DESC, reading_id DESC) = 1),
ids AS (SELECT equipment_id, max(reading_ts) AS last_reading_ts FROM readings_long
        WHERE equipment_id IS NOT NULL GROUP BY equipment_id)
SELECT i.equipment_id,
  max(value) FILTER (WHERE sensor_type = 'vibration_mm_s') AS vibration,
  max(value) FILTER (WHERE sensor_type = 'temperature_c') AS temperature,
  max(value) FILTER (WHERE sensor_type = 'pressure_bar') AS pressure,
  max(value) FILTER (WHERE sensor_type = 'current_a') AS current_a,
  max(value) FILTER (WHERE sensor_type = 'rpm') AS rpm,
  i.last_reading_ts
FROM ids i LEFT JOIN lat l USING (equipment_id)
GROUP BY i.equipment_id, i.last_reading_ts"""

FAILURE_STATS = _with(FAILURE_STATS_CTE, "SELECT * FROM fstats")

RUL_FEATURES = _with(f"{REG},\n{FEATURES_CTE}", "SELECT * FROM feats")

RUL_PREDICTIONS = _with(PREDICTIONS_CTE, f"SELECT {PRED_COLS} FROM preds")

RUL_KPIS = _with(PREDICTIONS_CTE, """SELECT count(*) AS assets,
  count(*) FILTER (WHERE failure_risk = 'IMMINENT') AS imminent,
  count(*) FILTER (WHERE failure_risk = 'SOON') AS soon,
  avg(CAST(predicted_days_to_failure AS DOUBLE)) AS avg_days_to_failure
FROM preds""")

RISK_DISTRIBUTION = _dist(PREDICTIONS_CTE, "preds", "failure_risk", "n_assets")

PREDICTION_LISTING = _with(PREDICTIONS_CTE, """SELECT row_number() OVER (
    ORDER BY predicted_days_to_failure, equipment_id) AS position,
  equipment_id, equipment_name, equipment_type, status, health_score,
  predicted_days_to_failure, failure_risk, failure_count
FROM preds""")

RUL_KPI_TILES = _with(PREDICTIONS_CTE, "SELECT tile, value FROM (" + _TILE.format(
    src="preds", l0="Assets", l1="Imminent", c1="failure_risk", v1="IMMINENT",
    l2="Avg days to failure", m2="avg(CAST(predicted_days_to_failure AS DOUBLE))",
    l3="Avg health", m3="avg(CAST(health_score AS DOUBLE))") + ") ORDER BY i")

RUL_RISK_DONUT = _with(PREDICTIONS_CTE, """SELECT failure_risk, n_assets,
  100.0 * n_assets / sum(n_assets) OVER () AS pct
FROM (SELECT failure_risk, count(DISTINCT equipment_id) AS n_assets FROM preds
      WHERE failure_risk IS NOT NULL GROUP BY failure_risk)
ORDER BY n_assets DESC, failure_risk LIMIT 10""")

RUL_DAYS_BARS = _with(PREDICTIONS_CTE, """, base AS (
  SELECT * FROM preds WHERE equipment_type IS NOT NULL AND failure_risk IS NOT NULL),
keep AS (
  SELECT equipment_type FROM base GROUP BY equipment_type
  ORDER BY avg(CAST(predicted_days_to_failure AS DOUBLE)) DESC NULLS LAST, equipment_type
  LIMIT 20)
SELECT equipment_type, failure_risk,
  avg(CAST(predicted_days_to_failure AS DOUBLE)) AS avg_days_to_failure
FROM base WHERE equipment_type IN (SELECT equipment_type FROM keep)
GROUP BY equipment_type, failure_risk""")

# ---- plant hierarchy ----------------------------------------------------------------------

ASSET_HEALTH_BY_LINE = _with(BY_LINE_CTE, "SELECT * FROM by_line")

HIERARCHY_COUNTS = _with(BY_LINE_CTE, """SELECT 'plant' AS level, plant_name,
  CAST(NULL AS VARCHAR) AS production_line, count(*) AS n_assets
FROM by_line GROUP BY plant_name
UNION ALL
SELECT 'line', plant_name, production_line, count(*) FROM by_line
GROUP BY plant_name, production_line""")

LATEST_INGESTED = """SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC, reading_id DESC,
    equipment_id DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS INTEGER) AS position, *
FROM sensor_readings_realtime ORDER BY position LIMIT 200"""

HIERARCHY_KPIS = _with(BY_LINE_CTE, """SELECT count(DISTINCT plant_name) AS plants,
  count(DISTINCT production_line) AS lines, count(*) AS assets,
  (SELECT least(count(*), 200) FROM sensor_readings_realtime) AS realtime_readings
FROM by_line""")

ASSET_LISTING_BY_PLANT = _with(BY_LINE_CTE, """SELECT row_number() OVER (
    ORDER BY plant_name, production_line, equipment_name NULLS LAST, equipment_id) AS position,
  * FROM by_line""")

SENSOR_ROLLUP_CTE = f"""{ALERTS_CTE},
ph AS (SELECT DISTINCT * FROM plant_hierarchy),
by_line AS (
  SELECT p.plant_name, p.production_line, p.equipment_id, p.equipment_type, p.asset_name,
         h.equipment_name, h.health_score, h.status, h.criticality, h.critical_sensors,
         h.warning_sensors, h.last_maintenance
  FROM ph p JOIN fh h USING (equipment_id)),
rollup AS (
  SELECT b.plant_name, b.production_line, b.equipment_id AS asset_id,
         b.equipment_name AS asset_name, b.health_score, b.critical_sensors,
         b.warning_sensors, b.status, b.criticality, a.sensor_type AS anomaly_type,
         a.trend_direction AS severity, a.current_value AS sensor_value,
         a.threshold_high AS threshold, a.hours_to_breach_estimate AS hours_to_breach
  FROM by_line b LEFT JOIN alerts a USING (equipment_id))"""

SENSOR_ROLLUP = _with(SENSOR_ROLLUP_CTE, "SELECT * FROM rollup")

LINE_HEALTH_ROLLUP = _with(BY_LINE_CTE, """SELECT plant_name, production_line, count(*) AS n_assets,
  avg(CAST(health_score AS DOUBLE)) AS avg_health_score,
  count(*) FILTER (WHERE status = 'CRITICAL') AS critical_assets,
  count(*) FILTER (WHERE critical_sensors > 0) AS assets_with_critical_sensors,
  CAST(sum(critical_sensors) AS BIGINT) AS critical_sensors,
  CAST(sum(warning_sensors) AS BIGINT) AS warning_sensors
FROM by_line GROUP BY plant_name, production_line""")

WORK_ORDER_CONTEXT = _with(SENSOR_ROLLUP_CTE, """, pick AS (
  SELECT * FROM rollup QUALIFY row_number() OVER (
    PARTITION BY asset_id ORDER BY hours_to_breach NULLS LAST, anomaly_type) = 1)
SELECT asset_id,
  'Asset: ' || asset_name || chr(10) ||
  'Location: ' || coalesce(plant_name, '') || ' / ' || coalesce(production_line, '') || chr(10) ||
  'Status: ' || status || chr(10) ||
  'Criticality: ' || criticality || chr(10) ||
  'Health score: ' || coalesce(CAST(health_score AS VARCHAR), '') || chr(10) ||
  'Critical sensors: ' || coalesce(CAST(critical_sensors AS VARCHAR), '') || chr(10) ||
  'Warning sensors: ' || coalesce(CAST(warning_sensors AS VARCHAR), '') || chr(10) ||
  'Anomaly: ' || coalesce(anomaly_type, 'NONE') || ' (severity ' || coalesce(severity, 'NONE')
    || ')' || chr(10) ||
  'Sensor value: ' || coalesce(CAST(round(CAST(sensor_value AS DECIMAL(16,4)), 2) AS VARCHAR),
                               'n/a')
    || ' / threshold ' || coalesce(CAST(round(CAST(threshold AS DECIMAL(16,4)), 2) AS VARCHAR),
                                   'n/a') AS context
FROM pick""")


# ---- seeded draws: integer = lo + (first 15 hex digits of md5('salt:seed:key')) mod span ----

def _draw(salt: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:42:' || {key}), 1, 15)) AS BIGINT)"


TRAINING_CTE = f"""{PREDICTIONS_CTE},
label AS (
  SELECT x.*, CAST(least(greatest(
           (CASE WHEN x.failure_count > 0 THEN x.days_since_last_failure ELSE 200 END)
           - CASE h.status WHEN 'CRITICAL' THEN 150 WHEN 'OFFLINE' THEN 170
                           WHEN 'WARNING' THEN 80 ELSE 0 END
           + (-30 + {_draw('rul_label', 'x.equipment_id')} % 61), 5), 365) AS INTEGER)
           AS days_to_failure
  FROM feats x LEFT JOIN fh h USING (equipment_id))"""

RUL_TRAINING_DATA = _with(TRAINING_CTE, "SELECT * FROM label")

RUL_TRAIN_SPLIT = _with(TRAINING_CTE, f""",
d AS (SELECT DISTINCT equipment_id,
             CAST({_draw('split', 'equipment_id')} AS DOUBLE) / 1152921504606846976.0 AS u
      FROM label),
b AS (SELECT count(*) FILTER (WHERE u < 0.2) AS nt, count(*) AS n, min(u) AS lo, max(u) AS hi
      FROM d)
SELECT equipment_id,
  CASE WHEN nt = n AND n >= 2 AND u = hi THEN 'train'
       WHEN u < 0.2 OR (nt = 0 AND n >= 2 AND u = lo) THEN 'test'
       ELSE 'train' END AS split
FROM d, b""")

RUL_RULE_METRICS = _with(TRAINING_CTE, """,
j AS (SELECT CAST(p.predicted_days_to_failure AS DOUBLE) AS p,
             CAST(l.days_to_failure AS DOUBLE) AS y
      FROM preds p JOIN label l USING (equipment_id))
SELECT count(*) AS n, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0
       THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2
FROM j""")

ASSIGN_CTE = f"""ids AS (SELECT equipment_id, any_value(equipment_type) AS equipment_type
        FROM equipment GROUP BY equipment_id),
num AS (SELECT *, row_number() OVER (ORDER BY equipment_id) - 1 AS idx FROM ids),
lines AS (
  SELECT plant_name, production_line,
         row_number() OVER (ORDER BY production_line, plant_name) - 1 AS li
  FROM (SELECT DISTINCT plant_name, production_line FROM plant_hierarchy)),
assigned AS (
  SELECT l.plant_name, l.production_line, n.equipment_id, n.equipment_type,
         n.equipment_id || '-' || replace(n.equipment_type, '_', '-') AS asset_name,
         CAST(CAST({AS_OF} AS DATE)
              - CAST(365 + {_draw('installed', 'n.equipment_id')} % 1461 AS INTEGER) AS DATE)
           AS installed_date
  FROM num n JOIN lines l ON n.idx % (SELECT count(*) FROM lines) = l.li)"""

ASSIGN_LINES = _with(ASSIGN_CTE, "SELECT * FROM assigned")

NEW_ASSETS = _with(ASSIGN_CTE, """SELECT asset_name, equipment_id, plant_name, production_line,
  concat_ws(' ', equipment_type, equipment_id, 'on', production_line, 'at', plant_name)
    AS description
FROM assigned
WHERE asset_name IS NOT NULL
  AND asset_name NOT IN (SELECT asset_name FROM plant_hierarchy WHERE asset_name IS NOT NULL)""")


# ---- telemetry ----------------------------------------------------------------------------

READINGS_LONG_FROM_WIDE = """WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT reading_id, equipment_id, sensor_type, value, reading_ts FROM (
  SELECT reading_id, equipment_id, 'vibration_mm_s' AS sensor_type,
         CAST(vibration_mm_s AS DECIMAL(12,4)) AS value, "timestamp" AS reading_ts FROM r
  UNION ALL SELECT reading_id, equipment_id, 'temperature_c', CAST(temperature_c AS DECIMAL(12,4)),
         "timestamp" FROM r
  UNION ALL SELECT reading_id, equipment_id, 'pressure_bar', CAST(pressure_bar AS DECIMAL(12,4)),
         "timestamp" FROM r
  UNION ALL SELECT reading_id, equipment_id, 'current_a', CAST(current_a AS DECIMAL(12,4)),
         "timestamp" FROM r)
WHERE value IS NOT NULL"""

ALL_READINGS = """WITH u AS (
  SELECT *, 0 AS src, CAST(NULL AS TIMESTAMP) AS loaded FROM sensor_readings
  UNION ALL
  SELECT reading_id, equipment_id, "timestamp", vibration_mm_s, temperature_c, pressure_bar,
         current_a, operational_hours, 1, ingested_at FROM sensor_readings_realtime)
SELECT reading_id, equipment_id, "timestamp", vibration_mm_s, temperature_c, pressure_bar,
  current_a, operational_hours, CASE WHEN src = 0 THEN 'history' ELSE 'realtime' END AS source
FROM u WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY equipment_id, reading_id, "timestamp"
  ORDER BY src, loaded NULLS FIRST, vibration_mm_s NULLS FIRST, temperature_c NULLS FIRST,
           pressure_bar NULLS FIRST, current_a NULLS FIRST, operational_hours NULLS FIRST) = 1"""

HOURLY_CTE = """hourly AS (
  SELECT equipment_id AS series, date_trunc('hour', "timestamp") AS ds,
         avg(CAST(vibration_mm_s AS DOUBLE)) AS y
  FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2)"""

MODELS_CTE = HOURLY_CTE + """,
pts AS (
  SELECT series, ds, y, max(ds) OVER (PARTITION BY series) AS last_ds,
         (epoch_us(ds) - epoch_us(max(ds) OVER (PARTITION BY series))) / 3.6e9 AS x
  FROM hourly WHERE y IS NOT NULL),
models AS (
  SELECT series, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         sqrt(greatest(0.0, regr_syy(y, x) - regr_sxy(y, x) * regr_sxy(y, x) / regr_sxx(y, x))
              / (count(*) - 2)) AS resid_sd,
         max(last_ds) AS last_ds
  FROM pts GROUP BY series HAVING count(*) >= 3)"""

HOURLY_SERIES = f"WITH {HOURLY_CTE}\nSELECT series, ds, y FROM hourly"

FIT_ANOMALY_MODELS = f"WITH {MODELS_CTE}\nSELECT * FROM models"

DETECT_ANOMALIES = f"""WITH {MODELS_CTE},
fc AS (
  SELECT h.series, h.ds, h.y,
         m.intercept + m.slope * (epoch_us(h.ds) - epoch_us(m.last_ds)) / 3.6e9 AS forecast,
         m.resid_sd
  FROM hourly h JOIN models m USING (series) WHERE h.y IS NOT NULL)
SELECT series, ds, y, forecast, forecast - 2.576 * resid_sd AS lower_bound,
  forecast + 2.576 * resid_sd AS upper_bound,
  (y < forecast - 2.576 * resid_sd OR y > forecast + 2.576 * resid_sd) AS is_anomaly
FROM fc"""

ANOMALY_COUNTS = f"""WITH {MODELS_CTE},
fc AS (
  SELECT h.series, h.ds, h.y,
         m.intercept + m.slope * (epoch_us(h.ds) - epoch_us(m.last_ds)) / 3.6e9 AS forecast,
         m.resid_sd
  FROM hourly h JOIN models m USING (series) WHERE h.y IS NOT NULL),
flags AS (
  SELECT series, ds,
         (y < forecast - 2.576 * resid_sd OR y > forecast + 2.576 * resid_sd) AS a,
         (epoch_us({AS_OF}) - epoch_us(ds)) / 3.6e9 AS age
  FROM fc)
SELECT series, count(*) AS points, count(*) FILTER (WHERE a) AS anomalies,
  count(*) FILTER (WHERE a AND age <= 24) AS anomalies_last_24h,
  count(*) FILTER (WHERE a AND age <= 168) AS anomalies_last_7d,
  max(ds) FILTER (WHERE a) AS last_anomaly_ds
FROM flags GROUP BY series"""


# ---- documents and search -----------------------------------------------------------------

UPGRADE_DOC_SCHEMA = """SELECT doc_id, title, category, equipment_type, content, last_updated,
  equipment_id, author, doc_date, severity, part_number FROM maintenance_docs"""

INDEX_CTE = """toks AS (
  SELECT doc_id, category, equipment_type, equipment_id, author, severity,
         regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+') AS terms
  FROM maintenance_docs WHERE content IS NOT NULL),
idx AS (
  SELECT doc_id, term, CAST(count(*) AS INTEGER) AS tf,
         CAST(any_value(len(terms)) AS INTEGER) AS doc_len,
         any_value(category) AS category, any_value(equipment_type) AS equipment_type,
         any_value(equipment_id) AS equipment_id, any_value(author) AS author,
         any_value(severity) AS severity
  FROM (SELECT *, unnest(terms) AS term FROM toks) GROUP BY doc_id, term),
docstats AS (
  SELECT count(*) AS n_docs, avg(doc_len) AS avgdl
  FROM (SELECT DISTINCT doc_id, doc_len FROM idx)),
dfreq AS (SELECT term, count(*) AS df FROM idx GROUP BY term)"""

BUILD_SEARCH_INDEX = f"WITH {INDEX_CTE}\nSELECT * FROM idx"

BM25_SCORES = """qt AS (
  SELECT DISTINCT query_id, category_filter, equipment_type_filter, term
  FROM (SELECT *, unnest(regexp_extract_all(lower(query_text), '[\\p{{L}}\\p{{N}}]+')) AS term
        FROM {queries})),
scored AS (
  SELECT q.query_id, i.doc_id,
         sum(ln(1 + (s.n_docs - f.df + 0.5) / (f.df + 0.5)) * i.tf * 2.2
             / (i.tf + 1.2 * (0.25 + 0.75 * i.doc_len / s.avgdl))) AS score
  FROM qt q JOIN idx i USING (term) JOIN dfreq f USING (term), docstats s
  WHERE (q.category_filter IS NULL OR i.category = q.category_filter)
    AND (q.equipment_type_filter IS NULL OR i.equipment_type = q.equipment_type_filter)
  GROUP BY q.query_id, i.doc_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY
    round(score, 9 - CAST(floor(log10(abs(score))) AS INTEGER)) DESC, doc_id) AS rank
  FROM scored WHERE score <> 0)"""

SEARCH_DOCUMENTS = f"""WITH {INDEX_CTE},
{BM25_SCORES.format(queries="search_queries")}
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 10"""

AGENT_DOCUMENT_SEARCH = f"""WITH {INDEX_CTE},
{BM25_SCORES.format(queries="(SELECT 'agent' AS query_id, 'What is the vibration troubleshooting "
                            "procedure for cranes?' AS query_text, CAST(NULL AS VARCHAR) AS "
                            "category_filter, CAST(NULL AS VARCHAR) AS equipment_type_filter)")}
SELECT CAST(r.rank AS INTEGER) AS rank, r.doc_id, d.title, r.score
FROM ranked r JOIN maintenance_docs d USING (doc_id) WHERE r.rank <= 5"""

VECTOR_CTE = """dv AS (
  SELECT v.doc_id, d.category, d.equipment_type, CAST(v.embedding AS DOUBLE[]) AS e
  FROM doc_vectors v JOIN maintenance_docs d USING (doc_id)
  WHERE list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) > 0),
qv AS (
  SELECT query_id, category_filter, equipment_type_filter, CAST(embedding AS DOUBLE[]) AS e
  FROM search_queries
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
cos AS (
  SELECT q.query_id, d.doc_id,
         list_dot_product(q.e, d.e) / (sqrt(list_dot_product(q.e, q.e))
                                       * sqrt(list_dot_product(d.e, d.e))) AS cosine
  FROM qv q, dv d
  WHERE (q.category_filter IS NULL OR d.category = q.category_filter)
    AND (q.equipment_type_filter IS NULL OR d.equipment_type = q.equipment_type_filter)),
vranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY
    CASE WHEN cosine = 0 THEN 0
         ELSE round(cosine, 9 - CAST(floor(log10(abs(cosine))) AS INTEGER)) END DESC, doc_id)
    AS rank FROM cos)"""

VECTOR_SEARCH = f"""WITH {VECTOR_CTE}
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, cosine FROM vranked WHERE rank <= 10"""

HYBRID_SEARCH = f"""WITH {INDEX_CTE},
{BM25_SCORES.format(queries="search_queries")},
{VECTOR_CTE},
lists AS (
  SELECT query_id, doc_id, rank FROM ranked WHERE rank <= 10
  UNION ALL SELECT query_id, doc_id, rank FROM vranked WHERE rank <= 10),
fused AS (SELECT query_id, doc_id, sum(1.0 / (60 + rank)) AS fused_score
          FROM lists GROUP BY query_id, doc_id),
franked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY
    round(fused_score, 9 - CAST(floor(log10(abs(fused_score))) AS INTEGER)) DESC, doc_id) AS rank
  FROM fused)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, fused_score FROM franked
WHERE rank <= 10"""


# Query name -> reference SQL, for every job that has one.
REFERENCE_SQL: dict[str, str] = {
    "equipment_health": EQUIPMENT_HEALTH,
    "sensor_state": SENSOR_STATE,
    "fleet_health": FLEET_HEALTH,
    "breach_alerts": BREACH_ALERTS,
    "maintenance_schedule": MAINTENANCE_SCHEDULE,
    "nearest_breaches": NEAREST_BREACHES,
    "alert_kpis": ALERT_KPIS,
    "overview_kpis": OVERVIEW_KPIS,
    "fleet_headline": FLEET_HEADLINE,
    "alert_listing": ALERT_LISTING,
    "critical_equipment": CRITICAL_EQUIPMENT,
    "critical_alert": CRITICAL_ALERT,
    "watchlist_alerts": WATCHLIST_ALERTS,
    "asset_status_distribution": ASSET_STATUS_DISTRIBUTION,
    "worst_assets": WORST_ASSETS,
    "dispatch_candidates": DISPATCH_CANDIDATES,
    "health_by_type": HEALTH_BY_TYPE,
    "fleet_kpi_tiles": FLEET_KPI_TILES,
    "fleet_status_donut": FLEET_STATUS_DONUT,
    "fleet_score_bars": FLEET_SCORE_BARS,
    "lowest_health_equipment": LOWEST_HEALTH_EQUIPMENT,
    "overdue_order_count": OVERDUE_ORDER_COUNT,
    "active_alert_count": ACTIVE_ALERT_COUNT,
    "most_overdue_orders": MOST_OVERDUE_ORDERS,
    "backlog_kpis": BACKLOG_KPIS,
    "order_status_distribution": ORDER_STATUS_DISTRIBUTION,
    "priority_distribution": PRIORITY_DISTRIBUTION,
    "backlog_by_line": BACKLOG_BY_LINE,
    "sensor_pivot_max": SENSOR_PIVOT_MAX,
    "sensor_pivot_latest": SENSOR_PIVOT_LATEST,
    "failure_stats": FAILURE_STATS,
    "rul_features": RUL_FEATURES,
    "rul_predictions": RUL_PREDICTIONS,
    "rul_kpis": RUL_KPIS,
    "risk_distribution": RISK_DISTRIBUTION,
    "prediction_listing": PREDICTION_LISTING,
    "rul_kpi_tiles": RUL_KPI_TILES,
    "rul_risk_donut": RUL_RISK_DONUT,
    "rul_days_bars": RUL_DAYS_BARS,
    "asset_health_by_line": ASSET_HEALTH_BY_LINE,
    "hierarchy_counts": HIERARCHY_COUNTS,
    "latest_ingested": LATEST_INGESTED,
    "hierarchy_kpis": HIERARCHY_KPIS,
    "asset_listing_by_plant": ASSET_LISTING_BY_PLANT,
    "sensor_rollup": SENSOR_ROLLUP,
    "work_order_context": WORK_ORDER_CONTEXT,
    "readings_long_from_wide": READINGS_LONG_FROM_WIDE,
    "all_readings": ALL_READINGS,
    "hourly_series": HOURLY_SERIES,
    "fit_anomaly_models": FIT_ANOMALY_MODELS,
    "detect_anomalies": DETECT_ANOMALIES,
    "upgrade_doc_schema": UPGRADE_DOC_SCHEMA,
    "build_search_index": BUILD_SEARCH_INDEX,
    "search_documents": SEARCH_DOCUMENTS,
    "agent_document_search": AGENT_DOCUMENT_SEARCH,
    "vector_search": VECTOR_SEARCH,
    "hybrid_search": HYBRID_SEARCH,
    "rul_training_data": RUL_TRAINING_DATA,
    "rul_train_split": RUL_TRAIN_SPLIT,
    "rul_rule_metrics": RUL_RULE_METRICS,
    "assign_lines": ASSIGN_LINES,
    "new_assets": NEW_ASSETS,
    "anomaly_counts": ANOMALY_COUNTS,
    "line_health_rollup": LINE_HEALTH_ROLLUP,
}
