"""Document and work-order generation jobs, and the document-table schema upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth import schemas
from fleethealth.operators import documents as D
from fleethealth.plans import fleet as FL
from fleethealth.session import scratch_path
from fleethealth.sources.sinks import read_table, upgrade_table_schema
from fleethealth.sources.tables import Tables


def document_requests(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return D.document_requests(tables.equipment, tables.sensor_limits)


def sample_field_note_assets(spark: SparkSession, root: str) -> DataFrame:
    return D.sample_field_note_assets(Tables(spark, root).equipment, 20, FL.SEED)


def _stored_documents(spark: SparkSession, root: str) -> str:
    """Load the documents of ``root`` into a new table below the checkpoint root, give it the attribute
    columns that it lacks, and return its path."""
    target = scratch_path(spark, "documents")
    spark.read.parquet(f"{root.rstrip('/')}/maintenance_docs.parquet").write.parquet(target)
    upgrade_table_schema(spark, target, schemas.DOC_ATTRIBUTE_FIELDS_STRUCT.fields)
    return target


def _with_attributes(docs: DataFrame) -> DataFrame:
    return docs.select(*schemas.MAINTENANCE_DOCS_BASE.names, *schemas.DOC_ATTRIBUTE_FIELDS_STRUCT.names)


def generate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents table with the generated sets appended."""
    target = _stored_documents(spark, root)
    D.generate_documents(document_requests(spark, root), FL.AS_OF).write.mode("append").parquet(target)
    return _with_attributes(read_table(spark, target))


NEEDS_WORK = ("CRITICAL", "WARNING", "OFFLINE")


def generate_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Work orders for every hierarchy asset whose status calls for work.

    The chosen assets are all those with status CRITICAL, WARNING or OFFLINE
    (the statuses the dispatch pick list offers), drafted as one fleet job.
    """
    need = FL.fleet_health(spark, root).filter(F.col("status").isin(*NEEDS_WORK))
    ctx = FL.work_order_context(spark, root)
    chosen = ctx.join(need.selectExpr("equipment_id AS asset_id"), "asset_id", "left_semi")
    return D.generate_work_orders(chosen)


def upgrade_doc_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents table after its schema got the five attribute columns (those it lacked)."""
    return _with_attributes(read_table(spark, _stored_documents(spark, root)))
