"""Searches over stored tables in which most documents pass no query's filters."""

import datetime as dt

import pytest

from fleethealth import schemas
from fleethealth.operators import search as S
from fleethealth.plans import history, search

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "DOCS_PER_BLOCK", 1)
    kinds = ["Machine_Manual", "Machine_Manual", "Field_Note", "Machine_Manual"]
    docs = [(f"D{n}", f"Title {n}", kind, "PUMP", "seal wear " * (n + 300), NOON, None, None, None, None, None) for n, kind in enumerate(kinds)]
    queries = [("Q0", "seal", "Field_Note", None, NOON, [1.0, 0.0]), ("Q1", "seal", "Safety_Bulletin", None, NOON, [1.0, 0.0])]
    for name, rows in (("maintenance_docs", docs), ("search_queries", queries),
                       ("doc_vectors", [(f"D{n}", "m", [1.0, float(n)]) for n in range(4)])):
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_hybrid_search_where_most_documents_pass_no_filter(spark, root):
    found = search.hybrid_search(spark, root).collect()
    assert [(r.query_id, r.rank, r.doc_id) for r in found] == [("Q0", 1, "D2")]
    assert found[0].fused_score == pytest.approx(2 / 61)


def test_search_page_where_most_documents_pass_no_filter(spark, root):
    page = history.document_search_page(spark, root).collect()
    assert [(r.query_id, r.rank, r.doc_id, r.title, r.preview) for r in page] == [("Q0", 1, "D2", "Title 2", ("seal wear " * 302)[:2000])]


def test_searches_in_many_blocks_and_tasks_find_the_same(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.01"
    jobs = (search.search_documents, search.vector_search)
    for name in ("DOCS_PER_BLOCK", "ROWS_PER_BLOCK", "TERMS_PER_BLOCK", "QUERIES_PER_BLOCK"):
        monkeypatch.setattr(S, name, 1_000_000)
    ranks = lambda: [{(r.query_id, r.rank, r.doc_id) for r in job(spark, root).collect()} for job in jobs]
    whole = ranks()
    for name, most in (("DOCS_PER_BLOCK", 7), ("ROWS_PER_BLOCK", 500), ("TERMS_PER_BLOCK", 3), ("QUERIES_PER_BLOCK", 2)):
        monkeypatch.setattr(S, name, most)
    # Small results would otherwise come together in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ranks() == whole and all(whole)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
