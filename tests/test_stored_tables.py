"""Tables that later jobs read again: the search index, tables with new columns, numbered rows."""

import os
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.operators import search as S
from fleethealth.operators.keys import with_ordinal
from fleethealth.plans import search
from fleethealth.sources.sinks import read_table, upgrade_table_schema


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_searches_share_one_index_and_read_only_their_terms(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = search._stored_index(spark, root)
    assert search._stored_index(spark, root) == path
    question = spark.createDataFrame([("q", "crane")], "query_id string, query_text string")
    assert "PartitionFilters: [isnotnull(bucket" in _plan(S.bm25_search(path, question))


def test_changed_documents_get_a_new_index(spark, tmp_path):
    docs = spark.createDataFrame([("D1", "pump seal"), ("D2", None)], "doc_id string, content string")
    table = str(tmp_path / "maintenance_docs.parquet")
    docs.write.parquet(table)
    first = search._documents_version(spark, str(tmp_path))
    docs.write.mode("append").parquet(table)
    assert search._documents_version(spark, str(tmp_path)) != first


def test_only_scores_within_a_billionth_tie(spark):
    scores = [("q", "b", 1.000000004), ("q", "a", 1.000000001), ("r", "b", 0.3), ("r", "a", 0.1 + 0.2 - 1e-16)]
    rows = spark.createDataFrame(scores, "query_id string, doc_id string, score double")
    ranked = {(r.query_id, r.rank): r.doc_id for r in S.top_k_per_query(rows, "score", 2).collect()}
    assert ranked == {("q", 1): "b", ("q", 2): "a", ("r", 1): "a", ("r", 2): "b"}


def test_new_columns_leave_stored_files_alone(spark, tmp_path):
    path = str(tmp_path / "notes")
    spark.createDataFrame([("N1", "one"), ("N2", None)], "id string, text string").write.parquet(path)
    files = lambda: {p.name: p.read_bytes() for p in Path(path).glob("*.parquet")}
    before = files()
    fields = [T.StructField("text", T.StringType()), T.StructField("author", T.StringType())]
    upgrade_table_schema(spark, path, fields)
    after = files()
    assert before.items() <= after.items() and len(after) == len(before) + 1
    upgrade_table_schema(spark, path, fields)
    assert files() == after
    assert sorted(map(tuple, read_table(spark, path).collect())) == [("N1", "one", None), ("N2", None, None)]


def test_numbering_needs_no_shuffle_after_the_sort(spark):
    rows = with_ordinal(spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x")), [F.desc("x")], partitions=7)
    assert {(r.x, r.ordinal) for r in rows.collect()} == {(999 - i, i) for i in range(1000)}
    # All that is still shuffled are the row counts of the partitions.
    assert "hashpartitioning(x" not in _plan(rows) and "rangepartitioning" not in _plan(rows)
    assert "BroadcastHashJoin" in _plan(rows)
