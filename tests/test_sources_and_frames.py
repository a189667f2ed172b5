"""CSV loads with NULL tokens, load stamps, unions and numeric coercion."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from fleethealth.operators.frames import coerce_numeric, union_tables
from fleethealth.schemas import SENSOR_READINGS
from fleethealth.sources.csv import load_csv, stamp_ingest
from fleethealth.sources.sinks import add_missing_columns, write_table
from fleethealth.schemas import DOC_ATTRIBUTE_FIELDS_STRUCT, MAINTENANCE_DOCS_BASE


def test_csv_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "r.csv"), "w") as fh:
        # Made-up readings file for the test.
        fh.write("READING_ID,EQUIPMENT_ID,TIMESTAMP,VIB,TEMP,PRES,CUR,HOURS\n")
        fh.write('r1,,"",NULL,1.50,"2.25",x,7\n')
    r = load_csv(spark, folder, SENSOR_READINGS).first()
    assert r.equipment_id is None and r.timestamp is None and r.vibration_mm_s is None
    assert r.temperature_c == Decimal("1.50") and r.pressure_bar == Decimal("2.25")
    assert r.current_a is None and r.operational_hours == 7


def test_stamp_ingest_fills_missing_time(spark):
    df = spark.createDataFrame([("a",)], "reading_id string")
    r = stamp_ingest(df, "2024-04-01 00:00:00").first()
    assert r.ingested_at == dt.datetime(2024, 4, 1)


def test_union_and_coercion(spark):
    a = spark.createDataFrame([("1", "x")], "n string, s string")
    b = spark.createDataFrame([("2.5", 3)], "n string, k int")
    u = union_tables(a, b)
    assert u.columns == ["n", "s", "k"] and u.count() == 2
    c = coerce_numeric(u)
    assert dict(c.dtypes)["n"] == "double" and dict(c.dtypes)["s"] == "string"
    named = coerce_numeric(u, ["s"]).collect()
    assert [r.s for r in named] == [None, None]


def test_schema_upgrade_is_additive_and_idempotent(spark):
    docs = spark.createDataFrame([("D1", "t", "Field_Note", "PUMP", "text  é", dt.datetime(2024, 1, 1))],
                                 MAINTENANCE_DOCS_BASE)
    once = add_missing_columns(docs, DOC_ATTRIBUTE_FIELDS_STRUCT)
    twice = add_missing_columns(once, DOC_ATTRIBUTE_FIELDS_STRUCT)
    assert once.columns == twice.columns and len(once.columns) == 11
    assert once.first().content == "text  é"
    path = write_table(once, os.path.join(tempfile.mkdtemp(prefix="docs-"), "t"))
    assert spark.read.parquet(path).count() == 1
