"""DuckDB reference SQL for the jobs of ``history`` and the anomaly stream, used to test them."""

from __future__ import annotations

from fleethealth.plans.reference_sql import (ALERTS_CTE, ALL_READINGS, AS_OF, HYBRID_SEARCH, INDEX_CTE, MODELS_CTE,
                                             PREDICTIONS_CTE, SCHEDULE_CTE, STATE_CTE, WORK_ORDER_CONTEXT)

FAILURES = "f AS (SELECT DISTINCT * FROM failure_history)"
REGISTRY = "reg AS (SELECT DISTINCT * FROM equipment)"

RUL_HISTORY_TRAINING = f"""WITH {FAILURES}, {REGISTRY},
days AS (
  SELECT equipment_id, CAST(reading_ts AS DATE) AS day,
    max(value) FILTER (WHERE sensor_type = 'vibration_mm_s') AS vibration,
    max(value) FILTER (WHERE sensor_type = 'temperature_c') AS temperature,
    max(value) FILTER (WHERE sensor_type = 'pressure_bar') AS pressure,
    max(value) FILTER (WHERE sensor_type = 'current_a') AS current_a,
    max(value) FILTER (WHERE sensor_type = 'rpm') AS rpm
  FROM readings_long GROUP BY ALL),
past AS (
  SELECT d.equipment_id, d.day, count(*) AS n, avg(CAST(downtime_hours AS DOUBLE)) AS downtime,
    CAST(sum(total_impact) AS DOUBLE) / count(total_impact) AS cost, max(CAST(failure_date AS DATE)) AS last
  FROM days d JOIN f ON f.equipment_id = d.equipment_id AND CAST(failure_date AS DATE) < d.day GROUP BY ALL),
ahead AS (
  SELECT d.equipment_id, d.day, min(CAST(failure_date AS DATE)) AS next
  FROM days d JOIN f ON f.equipment_id = d.equipment_id AND CAST(failure_date AS DATE) >= d.day GROUP BY ALL)
SELECT d.*, CAST(d.day - g.install_date AS INTEGER) AS equipment_age_days, coalesce(p.n, 0) AS failure_count,
  p.downtime AS avg_downtime, p.cost AS avg_failure_cost, CAST(d.day - p.last AS INTEGER) AS days_since_last_failure,
  CAST(a.next - d.day AS INTEGER) AS days_to_failure
FROM days d JOIN reg g USING (equipment_id) LEFT JOIN past p USING (equipment_id, day)
LEFT JOIN ahead a USING (equipment_id, day)"""

BANDS_CTE = """{points} bands_of AS (
  SELECT h.series, h.ds, h.y, m.intercept + m.slope * (epoch_us(h.ds) - epoch_us(m.last_ds)) / 3.6e9 AS forecast,
    2.576 * m.resid_sd AS half
  FROM {table} h JOIN models m USING (series) WHERE h.y IS NOT NULL),
scored AS (
  SELECT series, ds, y, forecast, forecast - half AS lower_bound, forecast + half AS upper_bound,
    abs(y - forecast) - half > 1e-9 AS is_anomaly
  FROM bands_of)"""

ANOMALY_LEAD_TIMES = f"""WITH {MODELS_CTE}, {BANDS_CTE.format(points='', table='hourly')}, {FAILURES}
SELECT failure_id, equipment_id, failure_date, failure_type, count(*) AS scored_hours,
  count(*) FILTER (WHERE is_anomaly) AS anomalous_hours, min(ds) FILTER (WHERE is_anomaly) AS first_anomaly_ds,
  (epoch_us(failure_date) - epoch_us(min(ds) FILTER (WHERE is_anomaly))) / 3.6e9 AS lead_hours
FROM f JOIN scored ON series = equipment_id AND ds >= failure_date - INTERVAL 7 DAY AND ds + INTERVAL 1 HOUR <= failure_date
GROUP BY failure_id, equipment_id, failure_date, failure_type"""

REALTIME_ANOMALY_STREAM = f"""WITH {MODELS_CTE},
once AS (
  SELECT equipment_id, "timestamp" AS t, vibration_mm_s AS v FROM sensor_readings_realtime
  WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY equipment_id, reading_id, "timestamp"
                             ORDER BY ingested_at, vibration_mm_s NULLS LAST) = 1),
live AS (SELECT equipment_id AS series, date_trunc('hour', t) AS ds, avg(CAST(v AS DOUBLE)) AS y FROM once GROUP BY 1, 2),
{BANDS_CTE.format(points='', table='live')}
SELECT * FROM scored"""

ASSET_REPAIR_HISTORY = f"""WITH {FAILURES},
events AS (
  SELECT equipment_id, 'FAILURE' AS event, failure_id AS source_id, failure_date AS event_at, failure_type AS title,
    description AS details, CAST(repair_cost AS DECIMAL(12,2)) AS cost FROM f
  UNION ALL SELECT equipment_id, 'WORK_ORDER', wo_id, completed_date, wo_type, description, CAST(cost AS DECIMAL(12,2))
  FROM (SELECT DISTINCT * FROM work_orders WHERE completed_date IS NOT NULL)
  UNION ALL SELECT equipment_id, 'NOTE', doc_id, coalesce(CAST(doc_date AS TIMESTAMP), last_updated), title, content, NULL
  FROM maintenance_docs)
SELECT equipment_id, row_number() OVER (PARTITION BY equipment_id ORDER BY event_at DESC, event, source_id) AS position,
  event, source_id, event_at, title, details, cost
FROM events WHERE equipment_id IS NOT NULL"""

DOWNTIME_COSTS = f"""WITH {FAILURES}, {REGISTRY},
causes AS (
  SELECT equipment_type, root_cause, count(*) AS failures, CAST(coalesce(sum(downtime_hours), 0) AS BIGINT) AS downtime_hours,
    CAST(coalesce(sum(total_impact), 0) AS DECIMAL(22,2)) AS total_impact
  FROM f LEFT JOIN reg USING (equipment_id) GROUP BY ALL),
shares AS (
  SELECT row_number() OVER (ORDER BY total_impact DESC, equipment_type NULLS LAST, root_cause NULLS LAST) AS position, *,
    100.0 * CAST(total_impact AS DOUBLE) / nullif(CAST(sum(total_impact) OVER () AS DOUBLE), 0) AS pct_of_total
  FROM causes)
SELECT *, sum(pct_of_total) OVER (ORDER BY position) AS cumulative_pct FROM shares"""

RELIABILITY_BY_LINE = f"""WITH {FAILURES}, ph AS (SELECT DISTINCT * FROM plant_hierarchy),
assets AS (SELECT plant_name, production_line, count(DISTINCT equipment_id) AS n_assets FROM ph GROUP BY ALL),
broken AS (
  SELECT plant_name, production_line, count(*) AS failures, sum(downtime_hours) AS hours, avg(CAST(downtime_hours AS DOUBLE)) AS mttr
  FROM ph JOIN f USING (equipment_id)
  WHERE failure_date >= {AS_OF} - INTERVAL 365 DAY AND failure_date < {AS_OF} GROUP BY ALL)
SELECT plant_name, production_line, n_assets, coalesce(failures, 0) AS failures, CAST(coalesce(hours, 0) AS BIGINT) AS downtime_hours,
  (n_assets * 8760 - coalesce(hours, 0)) / failures AS mtbf_hours, mttr AS mttr_hours,
  100.0 * (n_assets * 8760 - coalesce(hours, 0)) / (n_assets * 8760) AS availability_pct
FROM assets LEFT JOIN broken USING (plant_name, production_line)"""

_PREDICTIONS = PREDICTIONS_CTE + ",\n" + ALERTS_CTE[ALERTS_CTE.index("al_base AS"):] + ",\n" + SCHEDULE_CTE.split(",\n", 1)[1]

ASSET_EXPOSURE = f"""WITH {_PREDICTIONS},
a AS (SELECT equipment_id, count(*) FILTER (WHERE hours_to_breach_estimate < 0) AS breached,
        min(hours_to_breach_estimate) FILTER (WHERE hours_to_breach_estimate >= 0) AS next FROM alerts GROUP BY 1),
o AS (SELECT equipment_id, count(*) AS orders, count(*) FILTER (WHERE days_overdue > 0) AS late, sum(cost_usd) AS cost
      FROM sched GROUP BY 1)
SELECT h.equipment_id, h.equipment_name, h.status, h.criticality, h.health_score, coalesce(breached, 0) AS breached_sensors,
  next AS next_breach_hours, p.predicted_days_to_failure, p.failure_risk, coalesce(orders, 0) AS active_orders,
  coalesce(late, 0) AS overdue_orders, CAST(coalesce(o.cost, 0) AS DECIMAL(20,2)) AS backlog_cost, s.avg_failure_cost
FROM fh h LEFT JOIN a USING (equipment_id) LEFT JOIN preds p USING (equipment_id) LEFT JOIN o USING (equipment_id)
LEFT JOIN fstats s USING (equipment_id)"""

REPAIR_EFFECT = """WITH o AS (SELECT DISTINCT * FROM work_orders WHERE completed_date IS NOT NULL),
r AS (SELECT DISTINCT * FROM sensor_readings WHERE vibration_mm_s IS NOT NULL),
sides AS (
  SELECT wo_id, o.equipment_id, wo_type, completed_date, count(*) FILTER (WHERE "timestamp" < completed_date) AS readings_before,
    count(*) FILTER (WHERE "timestamp" >= completed_date) AS readings_after,
    avg(CAST(vibration_mm_s AS DOUBLE)) FILTER (WHERE "timestamp" < completed_date) AS vibration_before,
    avg(CAST(vibration_mm_s AS DOUBLE)) FILTER (WHERE "timestamp" >= completed_date) AS vibration_after
  FROM o JOIN r ON r.equipment_id = o.equipment_id AND "timestamp" >= completed_date - INTERVAL 7 DAY
    AND "timestamp" < completed_date + INTERVAL 7 DAY GROUP BY ALL)
SELECT *, 100 * vibration_after / nullif(vibration_before, 0) AS after_pct FROM sides
WHERE readings_before > 0 AND readings_after > 0"""

# The context as worded for placed assets, over the whole fleet.
FLEET_WORK_ORDER_CONTEXT = (
    WORK_ORDER_CONTEXT.replace("FROM ph p JOIN fh h USING (equipment_id)", "FROM fh h LEFT JOIN ph p USING (equipment_id)")
    .replace("p.equipment_id, p.equipment_type", "h.equipment_id, h.equipment_type")
    .replace("SELECT asset_id,\n", "SELECT asset_id, plant_name IS NOT NULL AS placed,\n"))

DOCUMENT_SEARCH_PAGE = f"""SELECT query_id, rank, doc_id, title, category, equipment_type, equipment_id, author, doc_date,
  substr(content, 1, 2000) AS preview
FROM ({HYBRID_SEARCH}) JOIN maintenance_docs USING (doc_id)"""

TELEMETRY_GAPS = f"""WITH {REGISTRY}, r AS ({ALL_READINGS}),
gaps AS (SELECT equipment_id, "timestamp" AS t, epoch_us(lead("timestamp") OVER (PARTITION BY equipment_id ORDER BY "timestamp"))
           - epoch_us("timestamp") AS gap FROM r),
seen AS (SELECT equipment_id, count(*) AS readings, max(t) AS last_reading_at FROM gaps GROUP BY 1),
longest AS (SELECT * FROM gaps WHERE gap IS NOT NULL QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY gap DESC, t) = 1)
SELECT equipment_id, equipment_name, criticality, location, coalesce(readings, 0) AS readings, last_reading_at,
  (epoch_us({AS_OF}) - epoch_us(last_reading_at)) / 3.6e9 AS silent_hours, gap / 3.6e9 AS longest_gap_hours, t AS gap_started_at
FROM reg LEFT JOIN seen USING (equipment_id) LEFT JOIN longest USING (equipment_id)"""

BREACH_EPISODES = f"""WITH {STATE_CTE},
rows_ AS (
  SELECT equipment_id, sensor_type, reading_id, reading_ts, greatest(value - alarm_high, alarm_low - value) AS excess,
    coalesce(value > alarm_high OR value < alarm_low, false) AS is_out, lead(reading_ts) OVER w AS next,
    row_number() OVER w AS place
  FROM rl LEFT JOIN bands USING (sensor_type) WINDOW w AS (PARTITION BY equipment_id, sensor_type ORDER BY reading_ts, reading_id)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY equipment_id, sensor_type ORDER BY place) AS run FROM rows_ WHERE is_out),
found AS (
  SELECT arg_min(reading_id, place) AS first_reading_id, equipment_id, sensor_type, min(reading_ts) AS started_at,
    max(reading_ts) AS last_out_at, count(*) AS readings, CAST(max(excess) AS DECIMAL(13,4)) AS worst_excess,
    max(struct_pack(p := place, n := next)).n AS ended_at
  FROM runs GROUP BY equipment_id, sensor_type, run)
SELECT *, (epoch_us(coalesce(ended_at, last_out_at)) - epoch_us(started_at)) / 3.6e9 AS hours_out FROM found"""

# Every sensor's newest reading as of every day, without carrying anything over.
FLEET_HEALTH_HISTORY = f"""WITH {REGISTRY}, {STATE_CTE},
known AS (SELECT rl.*, CAST(reading_ts AS DATE) AS d FROM rl JOIN reg USING (equipment_id)),
days AS (SELECT DISTINCT d AS day FROM known),
newest AS (SELECT *, row_number() OVER (PARTITION BY equipment_id, sensor_type, d ORDER BY reading_ts DESC, reading_id DESC) AS n FROM known
  QUALIFY n = 1),
standing AS (
  SELECT day, equipment_id, sensor_type, arg_max(value, d) AS v FROM days JOIN newest ON d <= day GROUP BY ALL),
scores AS (
  SELECT day, equipment_id, count(*) FILTER (WHERE v > alarm_high OR v < alarm_low) AS critical,
    count(*) FILTER (WHERE v <= alarm_high AND v >= alarm_low
                     AND (v > alarm_high - 0.1 * abs(alarm_high) OR v < alarm_low + 0.1 * abs(alarm_low))) AS warning
  FROM standing LEFT JOIN bands USING (sensor_type) GROUP BY ALL)
SELECT day, count(*) AS assets, avg(greatest(0, 100 - 20 * critical - 10 * warning)) AS avg_health_score,
  CAST(sum(critical) AS BIGINT) AS critical_sensors, CAST(sum(warning) AS BIGINT) AS warning_sensors FROM scores GROUP BY day"""

PREDICTIVE_SAVINGS = f"""WITH {FAILURES}, {REGISTRY},
o AS (SELECT DISTINCT wo_id, equipment_id, completed_date AS done, cost FROM work_orders WHERE completed_date IS NOT NULL),
timely AS (
  SELECT * FROM o WHERE EXISTS (
    SELECT 1 FROM sensor_readings r JOIN reg USING (equipment_id) WHERE r.equipment_id = o.equipment_id
      AND vibration_mm_s > vibration_threshold AND "timestamp" BETWEEN done - INTERVAL 7 DAY AND done)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.equipment_id = o.equipment_id AND failure_date BETWEEN done AND done + INTERVAL 30 DAY)),
months AS (SELECT equipment_id, date_trunc('month', done) AS month, count(*) AS n, sum(cost) AS cost FROM timely GROUP BY ALL),
types AS (SELECT equipment_type, CAST(coalesce(sum(n), 0) AS BIGINT) AS timely_repairs, count(month) AS failures_averted,
            CAST(coalesce(sum(cost), 0) AS DOUBLE) AS repair_cost FROM reg LEFT JOIN months USING (equipment_id) GROUP BY 1),
means AS (
  SELECT t.*, coalesce((SELECT avg(CAST(total_impact AS DOUBLE)) FROM f JOIN reg g USING (equipment_id)
                        WHERE g.equipment_type IS NOT DISTINCT FROM t.equipment_type),
                       (SELECT avg(CAST(total_impact AS DOUBLE)) FROM f)) AS mean_failure_cost
  FROM types t)
SELECT equipment_type, timely_repairs, failures_averted, mean_failure_cost,
  CASE WHEN failures_averted = 0 THEN 0 ELSE failures_averted * mean_failure_cost END AS averted_cost, repair_cost,
  averted_cost - repair_cost AS net_savings
FROM means"""

DISPATCH_DOCUMENTS = f"""WITH {ALERTS_CTE}, {INDEX_CTE},
described AS (
  SELECT CASE property_name WHEN 'oil_pressure_bar' THEN 'pressure_bar' ELSE property_name END AS sensor_type, description
  FROM sensor_limits QUALIFY row_number() OVER (PARTITION BY sensor_type ORDER BY property_name = 'oil_pressure_bar') = 1),
asked AS (
  SELECT a.equipment_id, a.sensor_type, a.equipment_type, c.category,
    unnest(list_distinct(regexp_extract_all(lower(coalesce(c.words, d.description, '') || ' ' || a.equipment_type), '[\\p{{L}}\\p{{N}}]+'))) AS term
  FROM alerts a JOIN described d USING (sensor_type),
    (VALUES ('Machine_Manual', NULL), ('Field_Note', NULL), ('Safety_Bulletin', 'lockout tagout'), ('Spare_Parts', NULL)) c(category, words)),
scored AS (
  SELECT q.equipment_id, q.sensor_type, q.category, i.doc_id,
    sum(ln(1 + (s.n_docs - f.df + 0.5) / (f.df + 0.5)) * i.tf * 2.2 / (i.tf + 1.2 * (0.25 + 0.75 * i.doc_len / s.avgdl))) AS score
  FROM asked q JOIN idx i USING (term) JOIN dfreq f USING (term), docstats s
  WHERE lower(trim(i.category)) = lower(q.category) AND lower(trim(i.equipment_type)) = lower(trim(q.equipment_type)) GROUP BY ALL)
SELECT s.equipment_id, sensor_type, s.category, doc_id, title, part_number, score FROM (
  SELECT *, max(score) OVER (PARTITION BY equipment_id, sensor_type, category) AS best FROM scored) s JOIN maintenance_docs USING (doc_id)
WHERE score >= best * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY s.equipment_id, sensor_type, s.category ORDER BY doc_id) = 1"""

HISTORY_SQL: dict[str, str] = {
    "telemetry_gaps": TELEMETRY_GAPS,
    "breach_episodes": BREACH_EPISODES,
    "fleet_health_history": FLEET_HEALTH_HISTORY,
    "predictive_savings": PREDICTIVE_SAVINGS,
    "dispatch_documents": DISPATCH_DOCUMENTS,
    "rul_history_training": RUL_HISTORY_TRAINING,
    "anomaly_lead_times": ANOMALY_LEAD_TIMES,
    "realtime_anomaly_stream": REALTIME_ANOMALY_STREAM,
    "asset_repair_history": ASSET_REPAIR_HISTORY,
    "asset_exposure": ASSET_EXPOSURE,
    "downtime_costs": DOWNTIME_COSTS,
    "reliability_by_line": RELIABILITY_BY_LINE,
    "repair_effect": REPAIR_EFFECT,
    "fleet_work_order_context": FLEET_WORK_ORDER_CONTEXT,
    "document_search_page": DOCUMENT_SEARCH_PAGE,
}
