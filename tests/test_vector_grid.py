"""Exact vector search over many blocks equals a brute-force ranking."""

import numpy as np

from fleethealth.operators import search as S


def test_grid_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "DOCS_PER_BLOCK", 40)
    monkeypatch.setattr(S, "QUERIES_PER_BLOCK", 7)
    rng = np.random.default_rng(7)
    # Made-up vectors for the test, with ties (repeated vectors) and one zero vector.
    dv = rng.normal(size=(150, 8)).round(1)
    dv[10] = dv[11]
    dv[20] = 0
    docs = [(f"D{i:03d}", ["Field_Note", "Machine_Manual"][i % 2], ["PUMP", "CRANE"][i % 3 == 0])
            for i in range(150)]
    qv = rng.normal(size=(25, 8)).round(1)
    filters = [(None, None), ("Field_Note", None), (None, "CRANE"), ("Machine_Manual", "PUMP")]
    queries = [(f"Q{j:02d}", *filters[j % 4], qv[j].astype(np.float32).tolist()) for j in range(25)]
    vec_df = spark.createDataFrame([(d, "m", dv[i].astype(np.float32).tolist())
                                    for i, (d, _, _) in enumerate(docs)],
                                   "doc_id string, model string, embedding array<float>")
    doc_df = spark.createDataFrame(docs, "doc_id string, category string, equipment_type string")
    q_df = spark.createDataFrame(queries, "query_id string, category_filter string, "
                                          "equipment_type_filter string, embedding array<float>")
    got = {(r.query_id, r.rank): r.doc_id for r in S.vector_search(vec_df, doc_df, q_df, 10).collect()}

    d32 = dv.astype(np.float32).astype(np.float64)
    want = {}
    for qid, cf, tf, e in queries:
        q = np.asarray(e, dtype=np.float64)
        cands = []
        for i, (d, c, t) in enumerate(docs):
            n = np.linalg.norm(d32[i])
            if n == 0 or (cf is not None and c != cf) or (tf is not None and t != tf):
                continue
            cos = float(d32[i] @ q / (n * np.linalg.norm(q)))
            cands.append((-float(f"{cos:.9e}"), d))
        for rank, (_, d) in enumerate(sorted(cands)[:10], start=1):
            want[(qid, rank)] = d
    assert got == want


def test_blocks_where_nothing_passes_a_filter(spark, monkeypatch):
    monkeypatch.setattr(S, "DOCS_PER_BLOCK", 1)
    vectors = spark.createDataFrame([(f"D{i}", "m", [1.0, float(i)]) for i in range(4)],
                                    "doc_id string, model string, embedding array<float>")
    docs = spark.createDataFrame([(f"D{i}", "Field_Note" if i == 2 else "Manual", "PUMP") for i in range(4)],
                                 "doc_id string, category string, equipment_type string")
    queries = spark.createDataFrame([("Q0", "Field_Note", None, [1.0, 0.0]), ("Q1", "Bulletin", None, [1.0, 0.0])],
                                    "query_id string, category_filter string, equipment_type_filter string, embedding array<float>")
    assert [(r.query_id, r.rank, r.doc_id) for r in S.vector_search(vectors, docs, queries).collect()] == [("Q0", 1, "D2")]
