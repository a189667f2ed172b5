"""Declared schemas of the raw tables. Schemas are declared, never inferred.

Column order matters: CSV loads are positional.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EQUIPMENT = _struct(
    ("equipment_id", S), ("equipment_name", S), ("equipment_type", S), ("manufacturer", S),
    ("install_date", D), ("last_service_date", D), ("location", S), ("criticality", S),
    ("status", S), ("vibration_threshold", dec(5, 2)), ("temperature_threshold", dec(5, 2)),
    ("pressure_threshold", dec(5, 2)))

READING_FIELDS = (
    ("reading_id", S), ("equipment_id", S), ("timestamp", TS), ("vibration_mm_s", dec(6, 3)),
    ("temperature_c", dec(6, 2)), ("pressure_bar", dec(6, 2)), ("current_a", dec(6, 2)),
    ("operational_hours", T.LongType()))

SENSOR_READINGS = _struct(*READING_FIELDS)
SENSOR_READINGS_REALTIME = _struct(*READING_FIELDS, ("ingested_at", TS))

READINGS_LONG = _struct(
    ("reading_id", S), ("equipment_id", S), ("sensor_type", S), ("value", dec(12, 4)),
    ("reading_ts", TS))

SENSOR_LIMITS = _struct(
    ("property_name", S), ("unit", S), ("data_type", S), ("alarm_low", dec(8, 2)),
    ("alarm_high", dec(8, 2)), ("description", S))

SENSOR_LANDING = _struct(
    ("file_name", S), ("line_no", T.IntegerType()), ("line", S), ("landed_at", TS))

WORK_ORDERS = _struct(
    ("wo_id", S), ("equipment_id", S), ("wo_type", S), ("priority", S), ("created_date", TS),
    ("scheduled_date", TS), ("completed_date", TS), ("status", S), ("cost", dec(10, 2)),
    ("description", S), ("root_cause", S))

FAILURE_HISTORY = _struct(
    ("failure_id", S), ("equipment_id", S), ("failure_date", TS), ("failure_type", S),
    ("root_cause", S), ("downtime_hours", T.LongType()), ("repair_cost", dec(12, 2)),
    ("production_loss", dec(12, 2)), ("total_impact", dec(12, 2)), ("description", S))

DOC_BASE_FIELDS = (
    ("doc_id", S), ("title", S), ("category", S), ("equipment_type", S), ("content", S),
    ("last_updated", TS))
# Attribute columns added to the documents table after its first release.
DOC_ATTRIBUTE_FIELDS = (
    ("equipment_id", S), ("author", S), ("doc_date", D), ("severity", S), ("part_number", S))
MAINTENANCE_DOCS = _struct(*DOC_BASE_FIELDS, *DOC_ATTRIBUTE_FIELDS)
MAINTENANCE_DOCS_BASE = _struct(*DOC_BASE_FIELDS)
DOC_ATTRIBUTE_FIELDS_STRUCT = _struct(*DOC_ATTRIBUTE_FIELDS)

DOC_VECTORS = _struct(("doc_id", S), ("model", S), ("embedding", T.ArrayType(T.FloatType())))

SEARCH_QUERIES = _struct(
    ("query_id", S), ("query_text", S), ("category_filter", S), ("equipment_type_filter", S),
    ("asked_at", TS), ("embedding", T.ArrayType(T.FloatType())))

PLANT_HIERARCHY = _struct(
    ("plant_name", S), ("production_line", S), ("equipment_id", S), ("equipment_type", S),
    ("asset_name", S), ("installed_date", D))

ASSET_MODEL = _struct(
    ("asset_id", S), ("asset_name", S), ("asset_model_id", S), ("parent_asset", S),
    ("properties", S), ("created_at", TS))

RAW_TABLES: dict[str, T.StructType] = {
    "equipment": EQUIPMENT,
    "sensor_readings": SENSOR_READINGS,
    "sensor_readings_realtime": SENSOR_READINGS_REALTIME,
    "readings_long": READINGS_LONG,
    "sensor_limits": SENSOR_LIMITS,
    "sensor_landing": SENSOR_LANDING,
    "work_orders": WORK_ORDERS,
    "failure_history": FAILURE_HISTORY,
    "maintenance_docs": MAINTENANCE_DOCS,
    "doc_vectors": DOC_VECTORS,
    "search_queries": SEARCH_QUERIES,
    "plant_hierarchy": PLANT_HIERARCHY,
}

# The five measured sensors, as named in long-form readings.
SENSOR_TYPES = ("vibration_mm_s", "temperature_c", "pressure_bar", "current_a", "rpm")
# Wide reading columns that are sensors (operational_hours is a counter, not a sensor).
WIDE_SENSOR_COLUMNS = ("vibration_mm_s", "temperature_c", "pressure_bar", "current_a")
