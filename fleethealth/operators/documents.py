"""Maintenance document requests, text generation and work-order drafting.

Text generation takes a caller-supplied batch function (a pandas Series of
prompts in, a Series of texts out) and runs it on executors with
``mapInPandas``, one Arrow batch at a time. No language model ships with the
library; the default generators build plain drafts from the request fields so
the pipeline runs end to end and a model can be plugged in later.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleethealth.functions import expressions as X
from fleethealth.operators.keys import sample_n, with_ordinal
from fleethealth.sources.tables import registry

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Generator = Callable[[pd.Series], pd.Series]

@dataclass(frozen=True)
class DocumentSet:
    """One kind of document: a request is made for every subject and topic.

    Subjects are equipment types, or sampled assets if ``per_asset``. Topics are (name, severity).
    """

    prefix: str
    category: str
    topics: tuple[tuple[str, str | None], ...]
    task: str
    author: str | None = None
    per_asset: bool = False


#: A small set to start with; pass your own to cover what your plant documents.
DOCUMENT_SETS = (
    DocumentSet("MAN", "Machine_Manual", (("Daily checks", None), ("Finding faults", None), ("Removal and refitting", None)),
                "Explain this task to a mechanic who is new to the machine, one step at a time.", "Documentation"),
    DocumentSet("FN", "Field_Note", (("Visit record", "INFO"), ("Open defects", "WARNING")),
                "Record what was seen, what was done and what is left to do.", per_asset=True),
    DocumentSet("SAF", "Safety_Bulletin", (("Safe isolation", "CRITICAL"), ("Working nearby", "WARNING")),
                "Say what can hurt people here and how they stay safe.", "Safety"),
    DocumentSet("SP", "Spare_Parts", (("Wearing parts", None), ("Sensors", None)),
                "List the parts to keep in stock and when to order more.", "Stores"),
)


def doc_id(prefix: str, n: Column) -> Column:
    """``PREFIX-0001``: zero-padded to four digits, wider numbers kept whole."""
    s = n.cast("string")
    return F.concat(F.lit(f"{prefix}-"), F.when(F.length(s) >= 4, s).otherwise(F.lpad(s, 4, "0")))


def sample_field_note_assets(equipment: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` distinct registered assets in a random order fixed by the ids and seed."""
    ids = registry(equipment).select("equipment_id", "equipment_type")
    s = sample_n(ids, "equipment_id", n, seed)
    return s.select(F.col("ordinal").cast("int").alias("ordinal"), "equipment_id",
                    "equipment_type")


def alarm_limits(sensor_limits: DataFrame) -> Column:
    """The alarm bands as one line of text, for prompts; the table has a row for each property."""
    band = F.concat_ws(" ", "property_name", F.col("alarm_low").cast("string"), F.lit("to"),
                       F.col("alarm_high").cast("string"), "unit")
    return sensor_limits.agg(F.array_join(F.sort_array(F.collect_list(band)), "; ")).scalar()


def _requests(equipment: DataFrame, kind: DocumentSet, limits: Column, n_assets: int, seed: int) -> DataFrame:
    if kind.per_asset:
        names = registry(equipment).select("equipment_id", "equipment_name")
        subjects = (sample_field_note_assets(equipment, n_assets, seed).join(names, "equipment_id")
                    .withColumn("subject", F.coalesce("equipment_name", "equipment_id")))
    else:
        subjects = (registry(equipment).filter(F.col("equipment_type").isNotNull()).select("equipment_type").distinct()
                    .select(F.lit(0).alias("ordinal"), F.lit(None).cast("string").alias("equipment_id"),
                            "equipment_type", F.col("equipment_type").alias("subject")))
    topics = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(name).alias("topic"),
                                F.lit(severity).cast("string").alias("severity"))
                       for k, (name, severity) in enumerate(kind.topics)])
    rows = with_ordinal(subjects.select("*", F.inline(topics)), [F.asc("ordinal"), F.asc("subject"), F.asc("k")],
                        name="n", start=1)
    title = F.concat_ws(": ", "subject", "topic")
    return rows.select(doc_id(kind.prefix, F.col("n")).alias("doc_id"), title.alias("title"),
                       F.lit(kind.category).alias("category"), "equipment_type", "equipment_id",
                       F.concat_ws("\n", title, F.lit(kind.task), F.concat(F.lit("Alarm limits: "), limits)).alias("prompt"),
                       "severity", F.lit(kind.author).cast("string").alias("author"))


def document_requests(equipment: DataFrame, sensor_limits: DataFrame, sets: Sequence[DocumentSet] = DOCUMENT_SETS,
                      n_field_assets: int = 20, seed: int = 42) -> DataFrame:
    """A numbered request for every subject and topic of each document set."""
    limits = alarm_limits(sensor_limits)
    return reduce(DataFrame.unionByName, [_requests(equipment, kind, limits, n_field_assets, seed) for kind in sets])


def draft_generator(prompts: pd.Series) -> pd.Series:
    """Default generator: a plain draft restating the request (no model involved)."""
    return prompts.map(lambda p: None if p is None else f"DRAFT. {p}")


def generate_text(df: DataFrame, prompt_col: str, generator: Generator | None = None,
                  output_col: str = "generated") -> DataFrame:
    """Add ``output_col`` = generator(prompts), run per Arrow batch on executors."""
    gen = generator or draft_generator
    schema = T.StructType(df.schema.fields + [T.StructField(output_col, T.StringType())])

    def run(batches):
        for pdf in batches:
            out = gen(pdf[prompt_col])
            yield pdf.assign(**{output_col: out.astype(object).where(out.notna(), None)})

    return df.mapInPandas(run, schema)


def generate_documents(requests: DataFrame, as_of, generator: Generator | None = None) -> DataFrame:
    """Generated documents in the documents-table layout, ready to append."""
    return generate_text(requests, "prompt", generator, "content").select(
        "doc_id", "title", "category", "equipment_type", "content",
        X.as_of_literal(as_of).alias("last_updated"), "equipment_id", "author",
        X.as_of_date(as_of).alias("doc_date"), "severity", F.lit(None).cast("string").alias("part_number"))


WORK_ORDER_SECTIONS = ("Summary", "Recommended Action", "Parts List", "Required Skills",
                       "Estimated Time", "Safety Notes")


def work_order_prompt(context: Column) -> Column:
    """Asks for one Markdown section after the other, on the asset described below."""
    return F.concat(F.lit("Headings: " + ", ".join(WORK_ORDER_SECTIONS) + ". Fill them in for this asset.\n\n"), context)


def draft_work_order(context: Column) -> Column:
    """A Markdown work order with the six sections, built from the context text."""
    first = F.regexp_extract(context, r"Anomaly: ([^\n]*)", 1)
    asset = F.regexp_extract(context, r"Asset: ([^\n]*)", 1)
    return F.concat(
        F.lit("# Work order: "), asset, F.lit("\n\n## Summary\n"), context,
        F.lit("\n\n## Recommended Action\nInspect and correct: "), first,
        F.lit("\n\n## Parts List\n- Replacement parts for the affected sensor assembly (1 set)"
              "\n\n## Required Skills\n- Maintenance technician\n\n## Estimated Time\n2-4 hours"
              "\n\n## Safety Notes\nApply lockout/tagout before work."))


def generate_work_orders(contexts: DataFrame, generator: Generator | None = None) -> DataFrame:
    """asset_id, prompt and a Markdown work order per context row.

    With a generator the prompt is sent to it on executors; without one the
    order is drafted by column expressions inside the JVM.
    """
    c = contexts.filter(F.col("context").isNotNull()).select(
        "asset_id", "context", work_order_prompt(F.col("context")).alias("prompt"))
    if generator is None:
        return c.select("asset_id", "prompt", draft_work_order(F.col("context")).alias("work_order"))
    return generate_text(c, "prompt", generator, "work_order").select("asset_id", "prompt",
                                                                      "work_order")
