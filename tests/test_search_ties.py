"""Scores tie if they lie at most 1e-9 apart; ties go to the smaller document id."""

import datetime as dt

from fleethealth import schemas
from fleethealth.operators import search as S


def ranked(spark, scores, k, relative):
    rows = spark.createDataFrame([("q", d, s) for d, s in scores], "query_id string, doc_id string, score double")
    return [r.doc_id for r in S.top_k_per_query(rows, "score", k, relative).orderBy("rank").collect()]


def test_ties_reach_1e_9_below_the_first_of_a_group(spark):
    # b is within 1e-9 of c; a is within 1e-9 of b, but not of c.
    scores = [("c", 1 + 1.2e-9), ("b", 1 + 0.4e-9), ("a", 1.0)]
    for relative in (True, False):
        assert ranked(spark, scores, 3, relative) == ["b", "c", "a"]
        assert ranked(spark, scores, 1, relative) == ["b"]
    assert ranked(spark, [("b", 1000 + 5e-7), ("a", 1000.0)], 1, relative=True) == ["a"]
    assert ranked(spark, [("b", 1000 + 5e-7), ("a", 1000.0)], 1, relative=False) == ["b"]
    assert ranked(spark, [("b", 1.0000000009), ("a", 1.0000000001)], 2, relative=True) == ["a", "b"]


def test_copies_beyond_the_limit_keep_the_smallest_ids(spark):
    scores = [(f"d{n:03}", 2.0 if n % 2 else 1.0) for n in range(200)]
    assert ranked(spark, scores, 3, True) == ["d001", "d003", "d005"]


def test_vector_search_follows_the_tie_rule(spark):
    # Cosine to (1, 0) falls short of 1 by half the square of the second component.
    vectors = [("d", [1.0, 0.0]), ("b", [1.0, 3e-5]), ("a", [1.0, 1e-4]), ("z", [0.0, 1.0])]
    docs = spark.createDataFrame([(d, d, "x", None, "text", dt.datetime(2024, 1, 1), None, None, None, None, None) for d, _ in vectors],
                                 schemas.MAINTENANCE_DOCS)
    stored = spark.createDataFrame([(d, "m", v) for d, v in vectors], schemas.DOC_VECTORS)
    asked = spark.createDataFrame([("q", "text", None, None, dt.datetime(2024, 1, 1), [2.0, 0.0])], schemas.SEARCH_QUERIES)
    for k in (3, 1):
        found = S.vector_search(stored, docs, asked, k).orderBy("rank").collect()
        assert [r.doc_id for r in found] == ["b", "d", "a"][:k]
