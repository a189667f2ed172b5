"""Document search: a term index, BM25 ranking, exact cosine ranking and fusion.

Scale design. The index is written once, in folders by a hash of the term, so
that a search reads only the folders of its own terms. Both searches split
documents and queries into hash blocks, score every two blocks inside one
task and keep only the top-k per query and block; they never materialise all
query-document pairs.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.operators.frames import scalar_fields

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terms: maximal runs of Unicode letters and digits, after lower-casing.
TERM_PATTERN = r"[\p{L}\p{N}]+"
BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
# Scores this close tie.
TIE = 1e-9
DOC_ATTRIBUTES = ("category", "equipment_type", "equipment_id", "author", "severity")
# Folders of a stored index.
TERM_BUCKETS = 64
# Most query vectors and document vectors that meet in one task.
QUERIES_PER_BLOCK = 4_000
DOCS_PER_BLOCK = 10_000
# Fewest document vectors worth a task of their own.
MIN_DOCS_PER_BLOCK = 50
# Most query terms and index rows that meet in one task, and fewest index rows worth one.
TERMS_PER_BLOCK = 100_000
ROWS_PER_BLOCK = 1_000_000
MIN_ROWS_PER_BLOCK = 20_000


def tokenize(text: Column | str) -> Column:
    """Array of terms of a text column (NULL stays NULL)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)


def index_documents(docs: DataFrame) -> DataFrame:
    """Per indexed document: doc_id, terms, doc_len and the filter attributes.

    Documents without content or terms are not indexed.
    """
    attrs = [F.col(a) if a in docs.columns else F.lit(None).cast("string").alias(a)
             for a in DOC_ATTRIBUTES]
    d = docs.filter(F.col("content").isNotNull()).select("doc_id", tokenize("content").alias("terms"), *attrs)
    # A document without terms explodes to no rows, so it never enters the index.
    return d.withColumn("doc_len", F.size("terms"))


def build_index(docs: DataFrame) -> DataFrame:
    """Term frequencies per (doc_id, term) with document length and attributes."""
    d = index_documents(docs)
    ex = d.select("doc_id", "doc_len", *DOC_ATTRIBUTES, F.explode("terms").alias("term"))
    g = ex.groupBy("doc_id", "term", "doc_len", *DOC_ATTRIBUTES).agg(
        F.count(F.lit(1)).cast("int").alias("tf"))
    return g.select("doc_id", "term", "tf", F.col("doc_len").cast("int").alias("doc_len"),
                    *DOC_ATTRIBUTES)


def _bucket(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def store_index(index: DataFrame, path: str) -> None:
    """Write the rows of :func:`build_index` to ``path``, in folders by term, with the corpus totals.

    Folders of frequent terms are spread over several tasks and files.
    """
    rows = index.withColumn("bucket", _bucket("term"))
    rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{path}/terms")
    (index.sparkSession.read.parquet(f"{path}/terms").select("doc_id", "doc_len").distinct()
     .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avgdl")).write.parquet(f"{path}/totals"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of :func:`build_index`."""
    return spark.read.parquet(f"{path}/terms").drop("bucket")


def query_terms(queries: DataFrame, text: str = "query_text") -> DataFrame:
    """Distinct terms per query, with the query's filter columns."""
    cols = [c for c in ("category_filter", "equipment_type_filter") if c in queries.columns]
    q = queries.select("query_id", *cols, F.explode(F.array_distinct(tokenize(text))).alias("term"))
    for c in ("category_filter", "equipment_type_filter"):
        if c not in q.columns:
            q = q.withColumn(c, F.lit(None).cast("string"))
    return q


def top_k_per_query(scored: DataFrame, score: str, k: int, relative: bool = True) -> DataFrame:
    """The ``k`` best documents per query, ties going to the smaller doc_id.

    From the best score down, scores at most ``TIE`` below the first of their group tie with it (as a
    share of it if ``relative``). Tasks first drop what can't be among the best: of equal scores all but
    ``k`` documents, and whatever lies below the k-th score by more than a tie. Two scores that tie share a
    bucket of scores in at least one of two layouts, so a rank over buckets keeps both. What is left of a
    query is a short list, whose ties are then told apart in one go.
    """
    value = F.col(score)
    level = (F.log(value) if relative else value) / F.lit(4 * TIE)
    equal = Window.partitionBy("query_id", score).orderBy("doc_id")
    few = scored.withColumn("_place", F.row_number().over(equal)).where(F.col("_place") <= k)
    both = few.select("query_id", "doc_id", score, F.posexplode(F.array(F.floor(level), F.floor(level + 0.5))).alias("_layout", "_bucket"))
    best = both.withColumn("_rank", F.rank().over(Window.partitionBy("query_id", "_layout").orderBy(F.desc("_bucket"))))
    best = best.where(F.col("_rank") <= k).groupBy("query_id", "doc_id").agg(F.first(score).alias("score"))
    lists = best.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "doc_id"))).alias("found"))

    start = F.struct(F.lit(None).cast("double").alias("first"), F.array().cast("array<struct<first:double,doc_id:string,score:double>>").alias("out"))

    def place(state: Column, row: Column) -> Column:
        mine = -row["below"]
        ties = state["first"] - mine <= F.lit(TIE) * (state["first"] if relative else F.lit(1.0))
        first = F.when(ties, state["first"]).otherwise(mine)
        return F.struct(first.alias("first"), F.concat(state["out"], F.array(F.struct(
            (-first).alias("first"), row["doc_id"].alias("doc_id"), mine.alias("score")))).alias("out"))

    ranked = F.slice(F.array_sort(F.aggregate("found", start, place, lambda state: state["out"])), 1, k)
    return lists.select("query_id", F.posexplode(ranked).alias("at", "row")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "row.doc_id", F.col("row.score").alias(score))


def _contenders(scores: np.ndarray, ids: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Places of the scores that may be among the ``k`` best: down to ``slack`` below the k-th, and of equal
    scores only ``k``, by ``ids``."""
    if len(scores) <= k:
        return np.arange(len(scores))
    near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - slack)
    near = near[np.lexsort((ids[near], -scores[near]))]
    first = np.searchsorted(-scores[near], -scores[near])
    return near[np.arange(near.size) - first < k]


def _blocks(rows: int, most: int, fewest: int, cores: int) -> int:
    """Number of blocks: small tables are spread over the cores, large ones cut to what a task holds."""
    return max(1, math.ceil(rows / most), min(cores, rows // fewest))


def _meet(docs: DataFrame, doc_blocks: int, queries: DataFrame, query_blocks: int):
    """Cells in which every block of documents meets every block of queries once.

    Block numbers have one type on both sides, as equal numbers of different types go to different tasks.
    """
    docs = (docs.withColumn("_db", F.pmod(F.xxhash64("doc_id"), F.lit(doc_blocks)).cast("int"))
            .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (queries.withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int"))
               .withColumn("_db", F.explode(F.sequence(F.lit(0), F.lit(doc_blocks - 1)))))
    return docs.groupBy("_db", "_qb").cogroup(queries.groupBy("_db", "_qb"))


def _codes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the texts are; -1 for NULL."""
    names = pc.unique(pa.chunked_array([*left.chunks, *right.chunks], left.type))
    return tuple(pc.fill_null(pc.index_in(c, names, skip_nulls=True), -1).to_numpy() for c in (left, right))


def _term_top_k(k: int):
    """Cell kernel: for each query of this block the documents of this block that may be among its top k."""
    def kernel(index: pa.Table, asked: pa.Table) -> pa.Table:
        term, asked_term = _codes(index["term"], asked["term"])
        category, asked_category = _codes(index["category"], asked["category_filter"])
        kind, asked_kind = _codes(index["equipment_type"], asked["equipment_type_filter"])
        ids = pc.unique(index["doc_id"])
        ids = ids.take(pc.sort_indices(ids, null_placement="at_start"))
        doc, weight = pc.index_in(index["doc_id"], ids).to_numpy(), index["weight"].to_numpy()
        order = np.argsort(term, kind="stable")
        term, doc, weight, category, kind = (c[order] for c in (term, doc, weight, category, kind))
        first, last = np.searchsorted(term, asked_term), np.searchsorted(term, asked_term, side="right")

        names = pc.unique(asked["query_id"])
        query = pc.index_in(asked["query_id"], names).to_numpy()
        rows = np.argsort(query, kind="stable")
        queries, docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for q, mine in enumerate(np.split(rows, np.flatnonzero(np.diff(query[rows])) + 1) if len(rows) else []):
            total = np.zeros(len(ids))
            for r in mine:
                at = slice(first[r], last[r])
                fits = np.ones(last[r] - first[r], bool)
                if asked_category[r] >= 0:
                    fits &= category[at] == asked_category[r]
                if asked_kind[r] >= 0:
                    fits &= kind[at] == asked_kind[r]
                total += np.bincount(doc[at][fits], weight[at][fits], len(ids))
            some = np.flatnonzero(total)
            if some.size:
                best = some[_contenders(total[some], some, k, 2 * TIE * total.max())]
                queries.append(np.full(len(best), q))
                docs.append(best)
                scores.append(total[best])
        return pa.table({"query_id": names.take(pa.array(np.concatenate(queries))), "doc_id": ids.take(pa.array(np.concatenate(docs))),
                         "score": np.concatenate(scores)})
    return kernel


def plain(text: Column) -> Column:
    """A text in lower case without surrounding white space."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", "")


def bm25_search(path: str, queries: DataFrame, k: int = 10, loose: bool = False) -> DataFrame:
    """Top-k documents per query by BM25 (k1 1.2, b 0.75) with attribute filters.

    ``path`` holds an index written by :func:`store_index`. Candidates share at
    least one term with the query and pass its category / equipment-type filters
    (each applied only when set). N, document frequencies and the mean length are
    over the whole index, ignoring filters. ``loose`` filters compare without regard to case and
    surrounding white space.
    """
    form = plain if loose else lambda text: text
    spark = queries.sparkSession
    qt = query_terms(queries)
    # At most TERM_BUCKETS numbers, which tell the scan the folders to read.
    buckets = [r.bucket for r in qt.select(_bucket("term").alias("bucket")).distinct().collect()]
    index = spark.read.parquet(f"{path}/terms").where(F.col("bucket").isin(buckets))
    dfreq = (index.join(qt.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    st = scalar_fields(spark.read.parquet(f"{path}/totals"))
    idf = dfreq.select(
        "term", st["avgdl"].alias("avgdl"),
        F.log(F.lit(1.0) + (st["n_docs"] - F.col("df") + F.lit(0.5))
              / (F.col("df") + F.lit(0.5))).alias("idf"))
    tf = F.col("tf").cast("double")
    norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.col("doc_len") / F.col("avgdl"))
    part = F.col("idf") * tf * F.lit(BM25_K1 + 1) / (tf + norm)
    weighted = index.join(idf, "term").select("term", "doc_id", form(F.col("category")).alias("category"),
                                              form(F.col("equipment_type")).alias("equipment_type"), part.alias("weight"))
    asked = qt.select("query_id", "term", form(F.col("category_filter")).alias("category_filter"),
                      form(F.col("equipment_type_filter")).alias("equipment_type_filter"))
    doc_blocks = _blocks(index.count(), ROWS_PER_BLOCK, MIN_ROWS_PER_BLOCK, spark.sparkContext.defaultParallelism)
    query_blocks = math.ceil(qt.count() / TERMS_PER_BLOCK) or 1
    scored = _meet(weighted, doc_blocks, asked, query_blocks).applyInArrow(
        _term_top_k(k), "query_id string, doc_id string, score double")
    return top_k_per_query(scored, "score", k)


# ---- exact vector search ------------------------------------------------------------------

_VEC_OUT = T.StructType([
    T.StructField("query_id", T.StringType()), T.StructField("doc_id", T.StringType()),
    T.StructField("cosine", T.DoubleType())])


def _unit_rows(vectors) -> tuple[np.ndarray, np.ndarray]:
    m = np.array([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)
    if m.ndim != 2:
        m = m.reshape(len(vectors), -1)
    norms = np.linalg.norm(m, axis=1)
    return m, norms


QUERY_CHUNK = 256  # queries scored per matrix product inside a cell


def _block_top_k(k: int):
    """Cell kernel: for each query of this block the documents of this block that may be among its top k."""
    def found(queries: list, docs: list, scores: list) -> pd.DataFrame:
        # With types of their own, as a cell may find nothing and an empty list has none.
        return pd.DataFrame({"query_id": pd.Series(queries, dtype=object), "doc_id": pd.Series(docs, dtype=object),
                             "cosine": pd.Series(scores, dtype=float)})

    def kernel(docs: pd.DataFrame, qs: pd.DataFrame) -> pd.DataFrame:
        if docs.empty or qs.empty:
            return found([], [], [])
        dm, dn = _unit_rows(docs["embedding"].tolist())
        keep = dn > 0
        docs, dm, dn = docs[keep].reset_index(drop=True), dm[keep], dn[keep]
        qm, qn = _unit_rows(qs["embedding"].tolist())
        qkeep = qn > 0
        qs, qm, qn = qs[qkeep].reset_index(drop=True), qm[qkeep], qn[qkeep]
        if docs.empty or qs.empty:
            return found([], [], [])
        du, qu = dm / dn[:, None], qm / qn[:, None]
        doc_ids = docs["doc_id"].to_numpy()
        rank_of_id = np.empty(len(doc_ids), dtype=np.int64)
        rank_of_id[np.argsort(doc_ids, kind="stable")] = np.arange(len(doc_ids))
        cat = docs["category"].to_numpy(dtype=object)
        typ = docs["equipment_type"].to_numpy(dtype=object)
        masks: dict = {}
        out_q, out_d, out_s = [], [], []
        for start in range(0, len(qs), QUERY_CHUNK):
            scores = du @ qu[start:start + QUERY_CHUNK].T  # (docs, queries in chunk)
            for j in range(scores.shape[1]):
                i = start + j
                filt = (qs["category_filter"].iat[i], qs["equipment_type_filter"].iat[i])
                if filt not in masks:
                    m = np.ones(len(doc_ids), dtype=bool)
                    if filt[0] is not None:
                        m &= cat == filt[0]
                    if filt[1] is not None:
                        m &= typ == filt[1]
                    masks[filt] = np.nonzero(m)[0]
                idx = masks[filt]
                if idx.size == 0:
                    continue
                s = scores[idx, j]
                order = _contenders(s, rank_of_id[idx], k, 2 * TIE)
                out_q.extend([qs["query_id"].iat[i]] * len(order))
                out_d.extend(doc_ids[idx[order]].tolist())
                out_s.extend(s[order].tolist())
        return found(out_q, out_d, out_s)
    return kernel


def vector_search(doc_vectors: DataFrame, docs: DataFrame, queries: DataFrame,
                  k: int = 10) -> DataFrame:
    """Top-k documents per query embedding by exact cosine similarity, with filters.

    Queries need a non-empty, non-zero embedding; documents a non-zero
    vector. The work is a grid of (document block, query block) cells, each
    scored in one task with a matrix product; each cell keeps its best per
    query, and of these come the overall top k.
    """
    d = doc_vectors.join(docs.select("doc_id", "category", "equipment_type"), "doc_id")
    d = d.filter(F.exists("embedding", lambda x: x != 0)).select(
        "doc_id", "category", "equipment_type", "embedding")
    q = queries.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)
                       & F.exists("embedding", lambda x: x != 0)).select(
        "query_id", "category_filter", "equipment_type_filter", "embedding")
    n_docs, n_queries = d.count(), q.count()
    doc_blocks = _blocks(n_docs, DOCS_PER_BLOCK, MIN_DOCS_PER_BLOCK, docs.sparkSession.sparkContext.defaultParallelism)
    query_blocks = math.ceil(n_queries / QUERIES_PER_BLOCK) or 1
    cells = _meet(d, doc_blocks, q, query_blocks).applyInPandas(_block_top_k(k), _VEC_OUT)
    return top_k_per_query(cells, "cosine", k, relative=False)


# Documents for a technician, and what to look for where it isn't the sensor's description.
DISPATCH_CATEGORIES = {"Machine_Manual": None, "Field_Note": None, "Safety_Bulletin": "lockout tagout", "Spare_Parts": None}


def dispatch_documents(path: str, docs: DataFrame, alerts: DataFrame, bands: DataFrame) -> DataFrame:
    """The best document of each category for every alert, found by its sensor's description and equipment type.

    Alerts of one sensor and type ask the same, so each question is searched once. ``path`` holds the stored index.
    """
    spark = alerts.sparkSession
    categories = spark.createDataFrame(list(DISPATCH_CATEGORIES.items()), "category_filter string, words string")
    asked = (alerts.select("sensor_type", "equipment_type").where("equipment_type IS NOT NULL").distinct()
             .join(F.broadcast(bands.select("sensor_type", "description")), "sensor_type")
             .withColumn("category_filter", F.explode(F.array(*[F.lit(c) for c in DISPATCH_CATEGORIES])))
             .join(F.broadcast(categories), "category_filter"))
    queries = asked.select(
        F.to_json(F.array("sensor_type", "equipment_type", "category_filter")).alias("query_id"), "sensor_type", "equipment_type",
        "category_filter", F.col("equipment_type").alias("equipment_type_filter"),
        F.concat_ws(" ", F.coalesce("words", "description"), "equipment_type").alias("query_text"))
    best = bm25_search(path, queries, k=1, loose=True)
    answers = (queries.select("query_id", "sensor_type", "equipment_type", F.col("category_filter").alias("category")).join(best, "query_id")
               .join(docs.select("doc_id", "title", "part_number"), "doc_id"))
    return alerts.select("equipment_id", "sensor_type", "equipment_type").join(answers, ["sensor_type", "equipment_type"]).select(
        "equipment_id", "sensor_type", "category", "doc_id", "title", "part_number", "score")


def fuse(rankings: list[DataFrame], k: int = 10, rrf_k: int = RRF_K) -> DataFrame:
    """Reciprocal-rank fusion: sum of 1 / (rrf_k + rank) over the lists containing a doc."""
    parts = [r.select("query_id", "doc_id", "rank") for r in rankings]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    fused = allr.groupBy("query_id", "doc_id").agg(
        F.sum(F.lit(1.0) / (F.lit(rrf_k) + F.col("rank"))).alias("fused_score"))
    return top_k_per_query(fused, "fused_score", k)
