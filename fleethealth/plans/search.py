"""Document search jobs: index, keyword, vector and fused rankings, agent lookup."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.operators import search as S
from fleethealth.operators.health import sensor_bands
from fleethealth.session import checkpoint_root, scratch_path
from fleethealth.sources.tables import Tables

AGENT_QUESTION = "What is the vibration troubleshooting procedure for cranes?"


def _documents_version(spark: SparkSession, root: str) -> str:
    """A text that changes whenever files of the documents table do."""
    files = spark.read.parquet(f"{root.rstrip('/')}/maintenance_docs.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0] or "empty"


def _stored_index(spark: SparkSession, root: str) -> str:
    """Path of the stored index of the documents as they are now; the first search builds it.

    An index is listed under its documents' version once it is complete, so a build that failed or
    runs at the same time is never read.
    """
    listed = f"{checkpoint_root(spark)}/search-indexes/{_documents_version(spark, root)}"
    try:
        path = spark.read.text(listed).agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no index of this version yet
            raise
        path = None
    if path is None:
        path = scratch_path(spark, "search-index")
        S.store_index(S.build_index(Tables(spark, root).maintenance_docs), path)
        spark.createDataFrame([(path,)], "value string").coalesce(1).write.mode("append").text(listed)
    return path


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the stored index."""
    return S.read_index(spark, _stored_index(spark, root))


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return S.bm25_search(_stored_index(spark, root), Tables(spark, root).search_queries, k=10)


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.vector_search(t.doc_vectors, t.maintenance_docs, t.search_queries, k=10)


def hybrid_search(spark: SparkSession, root: str) -> DataFrame:
    return S.fuse([search_documents(spark, root), vector_search(spark, root)], k=10)


def agent_document_search(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    q = spark.createDataFrame([("agent", AGENT_QUESTION)], "query_id string, query_text string")
    hits = S.bm25_search(_stored_index(spark, root), q, k=5)
    titles = t.maintenance_docs.select("doc_id", "title")
    return hits.join(titles, "doc_id").select("rank", "doc_id", "title", "score") \
        .orderBy("rank")


__all__ = ["build_search_index", "search_documents", "vector_search", "hybrid_search",
           "agent_document_search"]


def dispatch_documents(spark: SparkSession, root: str, alerts: DataFrame) -> DataFrame:
    """The best manual, field note, safety bulletin and spare-parts entry for each alert."""
    t = Tables(spark, root)
    return S.dispatch_documents(_stored_index(spark, root), t.maintenance_docs, alerts, sensor_bands(t.sensor_limits))
