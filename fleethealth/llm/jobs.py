"""The operators as jobs over a folder of ``<table>.parquet``: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm import (audits, benchmarks, duplicates, lines, pairs, quality, repeats, resampling, rollups,
                             secrets, shards, toxicity, vectors)
from fleethealth.llm.samples import held_out
from fleethealth.llm.tokens import vocabulary
from fleethealth.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, fitted on the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, fitted on the labels that are not held out."""
    docs = table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger below the checkpoint folder."""
    found = secrets.scan_versions(table(spark, root, "documents"), scratch_path(spark, "secrets"), "first")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    spans = F.coalesce("spans", F.array())
    return (found.withColumn("spans", spans)
            .select("doc_id", *map(count, ("assign", "access", "hex")),
                    F.sha2(secrets.span_text(F.col("spans")), 256).alias("base_sha256"),
                    secrets.span_text(F.col("spans")).alias("spans"), "blob"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents, tokens and characters by source, language and tokenizer."""
    docs = table(spark, root, "documents")
    totals = rollups.TokenTotals(spark, scratch_path(spark, "token-totals"))
    name = "byte_bpe_50k"
    totals.commit("first", docs.withColumn("change", F.lit("insert")), name,
                  rollups.token_counter(vocabulary(spark, f"{name}.tiktoken")))
    return totals.totals()


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the shard files."""
    path = scratch_path(spark, "token-shards")
    shards.write_shards(table(spark, root, "documents"), path, vocabulary(spark, "byte_bpe_50k.json"))
    return shards.read_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    rows = table(spark, root, "embeddings")
    return vectors.nearest_vectors(rows, rows.where(F.col("vec_id") % 50 == 0))


def byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    ranks = vocabulary(spark, "byte_bpe_50k.tiktoken")
    coded = table(spark, root, "documents").select("doc_id", pairs.encode(F.col("text"), ranks).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2(pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items they come from."""
    path = scratch_path(spark, "word-index")
    benchmarks.build_index(table(spark, root, "documents"), path)
    found = benchmarks.find_passages(spark, path, table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of passages of 50 words or more."""
    return lines.remove_repeated_lines(table(spark, root, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return duplicates.near_duplicates(table(spark, root, "documents"), width=3, similarity=0.9)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from every source, in each of their orders."""
    path = scratch_path(spark, "filter-audit")
    docs = table(spark, root, "documents").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = audits.failing_ids(docs, path).join(labels, "doc_id", "left").select("row_id", "part", "quality", "toxic")
    return audits.order_effects(audits.failed_sets(rows, path, "ABCDE"), "ABCDE",
                                {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the rank of the twentieth that is drawn."""
    drawn = resampling.resample(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def unrepeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document and what is left of it without strings of 400 bytes that occur more than once."""
    found = repeats.remove_repeated_bytes(table(spark, root, "documents").select("doc_id", "text"), 400, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
