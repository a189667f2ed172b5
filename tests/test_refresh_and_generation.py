"""Jobs without a fixed output, checked another way.

The curated refresh must write exactly what the individual jobs return, every
document request must come back once with the generator's text, and the
'most critical' answer must equal a brute-force ranking of the health rows.
"""

import math
import os
from collections import Counter

import pandas as pd
import pytest

from fleethealth.operators import documents as doc_ops
from fleethealth.plans import curated, documents, fleet

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    return v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_writes_what_each_job_returns(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    paths = curated.refresh_curated(spark, root, str(tmp_path / "curated"), fleet.AS_OF)
    assert set(paths) == set(curated.CURATED_TABLES)
    for name in curated.CURATED_TABLES:
        expected = getattr(fleet, name)(spark, root)
        written = spark.read.parquet(paths[name]).select(*expected.columns)
        assert _rows(written) == _rows(expected), name


def test_refresh_twice_gives_the_same_tables(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    target = str(tmp_path / "curated")
    first = {n: _rows(spark.read.parquet(p))
             for n, p in curated.refresh_curated(spark, root, target, fleet.AS_OF).items()}
    again = curated.refresh_curated(spark, root, target, fleet.AS_OF)
    assert {n: _rows(spark.read.parquet(p)) for n, p in again.items()} == first


def test_generated_documents_cover_every_request_once(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    asked = documents.document_requests(spark, root)
    requests = asked.toPandas()

    def echo(prompts: pd.Series) -> pd.Series:  # a stand-in generator made up for the test
        return "text for: " + prompts.str.slice(0, 40)

    docs = doc_ops.generate_documents(asked, fleet.AS_OF, generator=echo).toPandas()
    assert len(docs) == len(requests)
    assert docs["doc_id"].is_unique
    assert set(docs["doc_id"]) == set(requests["doc_id"])
    both = docs.merge(requests[["doc_id", "prompt", "category"]], on="doc_id",
                      suffixes=("", "_req"))
    # A request whose subject lacks a name or type has no prompt, and so no text.
    has_prompt = both["prompt"].notna()
    assert (both.loc[~has_prompt, "content"].isna()).all()
    assert (both.loc[has_prompt, "content"]
            == "text for: " + both.loc[has_prompt, "prompt"].str.slice(0, 40)).all()
    assert (both["category"] == both["category_req"]).all()
    assert set(docs["category"]) == {"Machine_Manual", "Field_Note", "Safety_Bulletin",
                                     "Spare_Parts"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_most_critical_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    health = fleet.equipment_health(spark, root).toPandas()
    crit = health[health["criticality"] == "CRITICAL"].copy()
    crit["_null"] = crit["health_score_pct"].isna()
    crit = crit.sort_values(["_null", "health_score_pct", "equipment_id"], kind="stable")
    expected = list(zip(range(1, len(crit) + 1), crit["equipment_id"]))
    got = fleet.most_critical_equipment(spark, root).orderBy("rank").toPandas()
    assert list(zip(got["rank"], got["equipment_id"])) == expected
    assert (got["criticality"] == "CRITICAL").all()
