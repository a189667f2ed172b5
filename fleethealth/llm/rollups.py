"""Token totals kept up to date by signed changes.

Every batch of changes becomes signed rows in a ledger: an insert adds a document's counts, a
delete takes the counts away that the ledger holds for it, and a revision does both. With its rows
a batch stores their sums by source, language and tokenizer version. Totals add up these sums, a few
rows for each batch, so they never read the documents' own rows again.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm.tokens import rank_encoder

GROUP = ["source", "lang", "tokenizer"]
FIGURES = ["documents", "tokens", "characters"]
_STORED = ("doc_id string, source string, lang string, tokenizer string, documents bigint, "
           "tokens bigint, characters bigint, batch string, kind string")


def token_counter(content):
    """Column function that counts the tokens of whole texts; ``content`` broadcasts a rank file."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = rank_encoder(content.value)
        return pa.array([len(encoder(t.as_py() or "")) for t in texts], pa.int64())

    return count


class TokenTotals:
    """Totals in the folder ``path``, which all executors must share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _stored(self, kind: str) -> DataFrame:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).parquet(self.path).where(F.col("kind") == kind)

    def ledger(self) -> DataFrame:
        """The signed rows of all batches."""
        return self._stored("rows").drop("kind")

    def commit(self, batch: str, changes: DataFrame, tokenizer: str, count) -> None:
        """Apply ``changes``: ``change`` (insert, delete or revise), ``doc_id``, ``source``, ``lang``, ``text``.

        A batch is stored under its name once it is whole: one that failed half-way doesn't count and
        can be sent again, and a stored one stays as it is, whatever came after it. A delete takes away a
        document's counts under every tokenizer, a revision only those under ``tokenizer``. Null texts
        count as empty, null sources and languages as groups of their own, and repeated inserts as
        further documents. Deleting an unknown document changes nothing.
        """
        place = self.spark._jvm.org.apache.hadoop.fs.Path
        stored = place(f"{self.path}/batch={batch}")
        files = stored.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(stored):
            return
        changes = changes.withColumn("doc_id", F.col("doc_id").cast("string"))
        old = self.ledger()
        gone = (changes.where(F.col("change").isin("delete", "revise")).groupBy("doc_id")
                .agg(F.max(F.col("change") == "delete").alias("deleted")))
        taken = (old.join(gone, old["doc_id"].eqNullSafe(gone["doc_id"])
                          & (gone["deleted"] | (old["tokenizer"] == tokenizer)), "left_semi")
                 .groupBy("doc_id", *GROUP)
                 .agg(*[(-F.sum(c)).alias(c) for c in FIGURES])
                 .where("documents != 0 or tokens != 0"))
        added = (changes.where(F.col("change").isin("insert", "revise"))
                 .select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                         F.lit(1).cast("bigint").alias("documents"), count("text").alias("tokens"),
                         F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("characters")))
        # Readers pass over names that begin with "_".
        unfinished = f"{self.path}/_{uuid.uuid4().hex}"
        taken.unionByName(added).write.parquet(f"{unfinished}/kind=rows")
        rows = self.spark.read.parquet(f"{unfinished}/kind=rows")
        rows.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES]).write.parquet(f"{unfinished}/kind=sums")
        if not files.rename(place(unfinished), stored):
            raise OSError(f"{unfinished} could not be renamed to {stored}")

    def totals(self) -> DataFrame:
        """Documents, tokens and characters of each group that still has documents."""
        return (self._stored("sums").groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in FIGURES])
                .where("documents != 0"))
