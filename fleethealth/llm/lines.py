"""Removal of passages of whole lines that repeat across or within documents.

Lines get ids by their content. Prefix doubling then names what follows every line: the name of
``2 h`` lines from a place is made of the names of ``h`` lines there and ``h`` lines further on.
The names tell for every suffix how far it must go to hold ``min_words`` words, and suffixes with
equal names up to there share that prefix: they are an interval of the suffix array whose common
prefix is a repeated passage. Prefixes are named in the same way from their end backwards, as the
last lines of a repeated run may have too few words after them. The first place of each passage
stays; at later ones it goes, and overlapping passages make up one maximal run. All work is done by
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleethealth.llm.joins import spread_join
from fleethealth.session import scratch_path


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, text_id, place, name, length``: the fewest lines with ``min_words`` words from each line
    on, and those up to each line. Together they cover every run of lines with as many words."""
    # A line counts for at most min_words words, which doesn't change where that number is reached,
    # and for at least one, so that a passage has at most min_words lines.
    words = lambda line: F.least(F.greatest(F.size(F.split(F.trim(line), r"\s+")), F.lit(1)), F.lit(min_words))
    rows = docs.select("doc_id", "text_id", F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("name"), words(line).alias("words"))).alias("level0"))
    depth = 1
    while 2 ** depth < min_words:
        below, step = f"level{depth - 1}", 2 ** (depth - 1)
        further = F.slice(below, step + 1, F.size(below))
        rows = rows.withColumn(f"level{depth}", F.zip_with(below, further, lambda a, b: F.struct(
            F.xxhash64(a["name"], b["name"]).alias("name"),
            (a["words"] + F.coalesce(b["words"], F.lit(0))).alias("words"))))
        depth += 1
    # The widest stretches first, as long as they leave words to find; then one more line (-1).
    steps = F.array(*[F.lit(k) for k in [*reversed(range(depth)), -1]])

    def passage(edge: Column, back: bool) -> Column:
        """The fewest lines from ``edge`` on, or before it."""
        def advance(state: Column, step: Column) -> Column:
            width = F.pow(F.lit(2), F.greatest(step, F.lit(0))).cast("int")
            at = state["at"] - width if back else state["at"]
            cell = F.get("level0", at)
            for k in range(1, depth):
                cell = F.when(step == k, F.get(f"level{k}", at)).otherwise(cell)
            fits = (state["words"] + cell["words"] < min_words) | (step == -1)
            return F.when(cell.isNotNull() & fits, F.struct(
                (at if back else at + width).alias("at"), (state["words"] + cell["words"]).alias("words"),
                F.xxhash64(state["name"], cell["name"]).alias("name"))).otherwise(state)

        # Names differ by direction, as they join the same lines in another order.
        start = F.struct(edge.alias("at"), F.lit(0).alias("words"), F.lit(int(back)).cast("bigint").alias("name"))
        return F.aggregate(steps, start, advance, lambda end: F.struct(
            F.least(edge, end["at"]).alias("place"), end["name"].alias("name"), F.abs(end["at"] - edge).alias("length"),
            # Going back, a passage that needs its last line is also the shortest from its first line on.
            (end["words"] - (F.get("level0", edge - 1)["words"] if back else F.lit(0))).alias("words")))

    edges = F.sequence(F.lit(0), F.size("level0") - 1)
    found = F.concat(F.transform(edges, lambda k: passage(k, False)), F.transform(edges, lambda k: passage(k + 1, True)))
    return (rows.select("doc_id", "text_id", F.explode(F.filter(found, lambda p: p["words"] >= min_words)).alias("to"))
            .select("doc_id", "text_id", "to.place", "to.name", "to.length"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``text_id, runs``: for each text with later copies of passages, the lines (from, to) that they span."""
    path = scratch_path(docs.sparkSession, "passages")
    _passages(docs, min_words).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    place = F.struct("doc_id", "text_id", "place")
    first = (found.groupBy("name", "length").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    key = F.xxhash64("name", "length").alias("key")
    later = (spread_join(found.select("*", key), first.select(key, "first"), "key")
             .where(~place.eqNullSafe(F.col("first")))
             # A passage that overlaps its first place leaves that one whole.
             .withColumn("from", F.when(F.col("first.text_id") == F.col("text_id"), F.greatest(
                 "place", F.col("first.place") + F.col("length"))).otherwise(F.col("place")))
             .withColumn("to", F.col("place") + F.col("length")).where("from < to"))
    lines = Window.partitionBy("text_id").orderBy("from", "to")
    reach = F.max("to").over(lines.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select("text_id", "from", "to").distinct()
            .withColumn("apart", F.coalesce(F.col("from") > reach, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(lines.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_id", "run").agg(F.min("from").alias("from"), F.max("to").alias("to"))
            .groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("runs")))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of passages of whole lines with ``min_words`` words or more.

    The first copy by ``doc_id`` stays. ``text`` is rewritten, and ``n_lines`` and ``n_removed`` count
    the lines before and the lines gone; columns of these names are replaced. Rows equal in id and
    text are one document and fare alike. Null texts stay null, with one line and none removed; ids
    may be null and sort first. A text that is a later copy as a whole becomes empty.
    """
    keyed = docs.withColumn("__text_id", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    runs = repeated_runs(keyed.select("doc_id", F.col("__text_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("text")),
                         min_words).select(F.col("text_id").alias("__text_id"), F.col("runs").alias("__runs"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, k: ~F.exists("__runs", lambda r: (k >= r["from"]) & (k < r["to"])))
    gone = F.aggregate("__runs", F.lit(0), lambda n, r: n + r["to"] - r["from"])
    return (keyed.join(runs, "__text_id", "left")
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(1)))
            .withColumn("n_removed", F.coalesce(gone, F.lit(0)))
            .withColumn("text", F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .select(*docs.columns, *[c for c in ("n_lines", "n_removed") if c not in docs.columns]))
