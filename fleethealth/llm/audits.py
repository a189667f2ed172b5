"""How document filters interact: what each removes, alone and behind others, in every order.

Each filter leaves a relation of the ids that fail it. Documents meet these relations one after the
other: a left-semi join finds those that fail and a left-anti join those that survive, so that in the
end each carries the set of filters that it fails. Survivors, removals and losses of any sequence of
filters follow from how many documents fail each set, so the joins are done once for all sequences.
"""

from __future__ import annotations

import math
import re
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.joins import spread_join
from fleethealth.session import scratch_path

BLANKS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2,
                 signs: str = "#$%&*|") -> dict[str, Column]:
    """Conditions under which a text fails: too few words (A), repetitive words (B), too many capitals of
    A-Z (C), markup signs (D)."""
    words = F.array_remove(F.split(text, BLANKS, -1), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < min_words,
            "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
            "C": 100 * capitals.cast("bigint") > capital_percent * F.length(text),
            "D": text.rlike(f"[{re.escape(signs)}]")}


def failing_ids(docs: DataFrame, path: str) -> DataFrame:
    """Store below ``path``/filter=<letter> the ids of the documents that fail each filter of
    :func:`text_filters`, and E: a document with a smaller ``doc_id`` has the same text.

    Returns ``docs`` without their text, with ``row_id``, the id that the relations use. It is made of
    ``doc_id`` and text, so rows equal in both share it. Null texts count as empty. Null ids come after
    all others, and don't differ from each other.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.md5("text"))
    judged = (docs.withColumn("text", F.coalesce("text", F.lit("")))
              .select(*[c for c in docs.columns if c != "text"], digest.alias("__text"),
                      F.struct(*[c.alias(k) for k, c in text_filters(F.col("text")).items()]).alias("__fails"))
              .withColumn("row_id", F.unhex(F.md5(F.to_json(F.struct("doc_id", F.hex("__text").alias("text")))))))
    judged.write.parquet(f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    letters = judged.schema["__fails"].dataType.names
    failed = F.array_compact(F.array(*[F.when(F.col(f"__fails.{k}"), F.lit(k)) for k in letters]))
    # Nulls sort first in a struct, so the flag puts null ids last.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first = judged.groupBy("__text").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    copies = spread_join(judged, first, "__text").where(place > F.col("first")).select("row_id", F.lit("E").alias("filter"))
    (judged.select("row_id", F.explode(failed).alias("filter")).unionAll(copies).distinct()
     .write.partitionBy("filter").parquet(f"{path}/failing"))
    return judged.drop("__text", "__fails")


def failed_sets(rows: DataFrame, path: str, filters: str) -> DataFrame:
    """``rows`` with ``failed``: the letters of all filters that they fail, by the relations below ``path``."""
    spark = rows.sparkSession
    failing = spark.read.schema("row_id binary, filter string").parquet(f"{path}/failing")
    rows = rows.withColumn("failed", F.lit(""))
    for letter in filters:
        ids = failing.where(F.col("filter") == letter).select("row_id")
        caught = rows.join(ids, "row_id", "left_semi").withColumn("failed", F.concat("failed", F.lit(letter)))
        step = f"{path}/after-{letter}"
        caught.unionAll(rows.join(ids, "row_id", "left_anti")).write.parquet(step)
        rows = spark.read.parquet(step)
    return rows


def order_effects(rows: DataFrame, filters: str, losses: dict[str, Column]) -> DataFrame:
    """What every filter does in every order, for each ``part`` of ``rows``, which have the column ``failed``.

    One row for each part, ``filter_order`` and ``step`` (from 1), with the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail its filter but are gone already), ``unique_fails``
    (they fail no other filter), those removed here that each of ``losses`` holds for, and ``shapley``:
    the documents that the filter removes, summed over all orders. Zeros are listed too.
    """
    sets = (rows.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.count_if(c).alias(k) for k, c in losses.items()])
            .groupBy("part").agg(F.collect_list(F.struct("failed", "n", *losses)).alias("sets")))  # 2 ** filters at most
    orders = ["".join(order) for order in permutations(filters)]
    at, letters = F.col("step"), F.col("filter_order")
    steps = (sets.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("filter", F.substring(letters, at, F.lit(1))).withColumn("earlier", F.substring(letters, F.lit(1), at - 1)))

    fails = lambda s: F.contains(s["failed"], F.col("filter"))
    gone = lambda s: F.call_function("translate", s["failed"], F.col("earlier"), F.lit("")) != s["failed"]
    here = lambda s: fails(s) & ~gone(s)

    def total(condition, value=lambda s: s["n"]) -> Column:
        return F.aggregate(F.filter("sets", condition), F.lit(0).cast("bigint"), lambda n, s: n + value(s))

    return steps.select(
        "part", "filter_order", "step", total(lambda s: ~fails(s) & ~gone(s)).alias("kept"), total(here).alias("removed"),
        total(lambda s: fails(s) & gone(s)).alias("redundant"), total(lambda s: s["failed"] == F.col("filter")).alias("unique_fails"),
        *[total(here, lambda s, k=k: s[k]).alias(k) for k in losses],
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(fails, lambda s: (s["n"] * math.factorial(len(filters)) / F.length(s["failed"])).cast("bigint")).alias("shapley"))
