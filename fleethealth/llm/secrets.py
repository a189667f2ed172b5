"""Secret scans with a ledger of texts already scanned.

Every version of a document is addressed by the SHA-256 of its content (a blob). The ledger keeps
the findings of each blob under each version of the rules, so that a scan reads only pairs of blob
and rules it has not met; findings are then joined back to every place that holds the blob. All
matching is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleethealth.llm.joins import spread_join

#: Kind, pattern, and the group and least length that a match needs. Kinds are in order of report.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
RULES_VERSION = "1"
_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
_LEDGER = f"blob string, spans {_SPANS}, rules string, batch string"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a rule, leftmost first and apart, in code points.

    The pieces between matches and the matches themselves add up to the places.
    """
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.transform(pieces, F.length).alias("gap"), F.transform(matches, F.length).alias("size"),
                        F.transform(parts, F.length).alias("part"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + row["gap"]
        end = begin + F.coalesce(row["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(row["part"] >= least, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(rows, start, add, lambda state: state["found"])


def find_secrets(text: Column, rules=RULES) -> Column:
    """All spans of a text by start, then kind as listed; an empty array if there are none."""
    hits = []
    for rank, (kind, pattern, group, least) in enumerate(rules):
        # Most texts have no match long enough; this costs less than splitting them all.
        likely = pattern[:-1] + "{%d,}" % least if group == 0 and kind == "hex" else pattern
        hits.append(F.when(text.rlike(likely), _spans(text, rank, kind, pattern, group, least))
                    .otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*hits))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(_LEDGER).parquet(path) if exists else spark.createDataFrame([], _LEDGER)


def scan_versions(versions: DataFrame, ledger: str, batch: str, rules=RULES,
                  rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the texts of ``versions`` (``doc_id``, ``text``) that the ledger lacks under these rules.

    Returns ``doc_id``, ``blob`` and ``spans`` for every row of ``versions``; a null text counts as
    empty. New findings are written below ``ledger`` as one folder for each rules version and
    ``batch``; running a batch again replaces that folder with the same rows.
    """
    spark = versions.sparkSession
    placed = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = placed.withColumn("blob", F.sha2("text", 256))
    known = _ledger(spark, ledger).where((F.col("rules") == rules_version) & (F.col("batch") != batch))
    # One place stands for each unseen blob; equal rows may both do so, which the ledger's reader evens out.
    unseen = (placed.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
              .join(known.select("blob"), "blob", "left_anti"))
    same = placed["blob"].eqNullSafe(unseen["blob"]) & placed["doc_id"].eqNullSafe(unseen["doc_id"])
    (placed.join(unseen, same, "left_semi")
     .select("blob", find_secrets(F.col("text"), rules).alias("spans"))
     .write.mode("overwrite").parquet(f"{ledger}/rules={rules_version}/batch={batch}"))
    found = (_ledger(spark, ledger).where(F.col("rules") == rules_version)
             .groupBy("blob").agg(F.first("spans").alias("spans")))
    return spread_join(placed.select("doc_id", "blob"), found, "blob", "left").select("doc_id", "blob", "spans")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
