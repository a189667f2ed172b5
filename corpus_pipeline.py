"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before kept and
``sf_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame. All but the last keep the
columns of ``documents``. ``run`` writes every stage's result and reads it again for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm import benchmarks, duplicates, lines, pairs, quality
from fleethealth.llm.jobs import table
from fleethealth.llm.samples import held_out
from fleethealth.llm.tokens import vocabulary
from fleethealth.session import scratch_path


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a name of its own for each row in ``__row``, as ids may be null or repeated.

    Rows of stored tables are named by their file and place in it. Others are written first, so that
    every later reading sees the same rows.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("__row", place)
    except AnalysisException as error:
        if "_metadata" not in str(error):
            raise
    path = scratch_path(spark, "documents")
    docs.write.parquet(path)
    return spark.read.parquet(path).withColumn("__row", place)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of passages; documents of which nothing is left go."""
    cleaned = lines.remove_repeated_lines(docs)
    return (cleaned.where("n_removed < n_lines").withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, which share most runs of five words.

    One without an id stays only if no other of its group has one.
    """
    rows = _numbered(spark, docs)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    found = duplicates.near_duplicates(rows.select(name.alias("doc_id"), "text"), width=5, similarity=0.8)
    others = found.where("doc_id != component_id").select("doc_id.__row")
    return rows.join(others, "__row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows, path = _numbered(spark, docs), scratch_path(spark, "word-index")
    benchmarks.build_index(rows.select(F.col("__row").alias("doc_id"), "text"), path)
    leaks = benchmarks.find_passages(spark, path, table(spark, sf_dir, "benchmark")).where(F.size("hits") > 0)
    return rows.join(leaks.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether they decode to the text again."""
    ranks = vocabulary(spark, "byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                        pairs.encode(F.col("text"), ranks).alias("ids"))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                        (pairs.decode(F.col("ids"), ranks) == F.col("text").cast("binary")).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; intermediate results go below the checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
