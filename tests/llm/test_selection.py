"""Filter audits, importance resampling and repeated bytes against plain versions, on small rows with odd ones."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleethealth.llm import audits, jobs, repeats, resampling
from fleethealth.session import scratch_path

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(draw, n):
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n))


def corpus(seed=3):
    draw = random.Random(seed)
    texts = [prose(draw, draw.choice([3, 19, 20, 60, 250])) for _ in range(60)]
    texts += [texts[k] for k in (3, 3, 9)] + [f"{texts[k]} $ {prose(draw, 5)}" for k in range(20)]
    texts += [None, "", "", " \t", "WORD " * 300, "ab" * 900, "é́ ß 　x" * 50, "x" * 70 + " one " + "y" * 300]
    return list(enumerate(texts))


def frame(spark, rows):
    """Documents with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, ["s", "", None][(i or 0) % 3], "x", "y") for i, t in rows],
                                 "doc_id bigint, text string, source string, score string, core string")


def save(frames, folder):
    for name, rows in frames.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_audit_counts_every_order(spark):
    rows = corpus()
    labels = [(i, i % 2, i % 3 % 2) for i, _ in rows[:70]]
    folder = save({"documents": frame(spark, rows),
                   "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")}, scratch_path(spark, "audit-test"))
    first = {}
    for i, t in rows:
        first.setdefault(t or "", i)
    docs = []
    for i, t in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {k for k, c in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            bool(re.search("[#$%&*|]", t)), first[t] < i)) if c}
        docs.append((["s", "", ""][i % 3], fails, i < 70 and i % 2 == 1, i < 70 and i % 3 % 2 == 1))
    want = {}
    for part in ("s", ""):
        mine, removed = [d for d in docs if d[0] == part], Counter()
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                earlier = set(order[:k])
                here = [d for d in mine if f in d[1] and not earlier & d[1]]
                removed[f] += len(here)
                want[part, "".join(order), k + 1] = [
                    sum(not (earlier | {f}) & d[1] for d in mine), len(here), sum(f in d[1] and bool(earlier & d[1]) for d in mine),
                    sum(d[1] == {f} for d in mine), sum(d[2] for d in here), sum(d[3] for d in here)]
        for key in want:
            if key[0] == part:
                want[key].append(removed[key[1][key[2] - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_interactions(spark, folder).collect()}
    assert got == want


def test_audit_tells_rows_without_ids_apart(spark):
    path = scratch_path(spark, "audit-test")
    rows = audits.failing_ids(frame(spark, [(None, "a"), (None, "b"), (7, "a"), (7, "a"), (8, "a")]), path)
    got = sorted((r.doc_id or 0, r.failed) for r in audits.failed_sets(rows, path, "ABCDE").collect())
    assert got == [(0, "A"), (0, "AE"), (7, "A"), (7, "A"), (8, "AE")]
    path = scratch_path(spark, "audit-test")
    rows = audits.failing_ids(frame(spark, []), path)
    assert audits.failed_sets(rows, path, "ABCDE").count() == 0


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 1000 for run in runs], len(words)


def test_resampling_draws_the_highest_scores(spark):
    rows, target = corpus(), [f"{a} one two" for a in WORDS]
    known = {i: features(t) for i, t in rows}
    s, t = Counter(b for f, _ in known.values() for b in f), Counter(b for x in target for b in features(x)[0])
    ratio = lambda b: (t[b] + 1) * (s.total() + 1000) / ((s[b] + 1) * (t.total() + 1000))
    want = {}
    for i, (found, words) in known.items():
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fit = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(fit[:len(fit) * 30 // 100])}
    got = resampling.resample(frame(spark, rows), spark.createDataFrame([(x,) for x in target], "text string"), 30, buckets=1000)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == \
        {i: [*w, ranks.get(i)] for i, w in want.items()}


def test_resampling_of_repeated_null_and_no_rows(spark):
    target = spark.createDataFrame([("alpha beta",)], "text string")
    same = "alpha " * 30
    rows = resampling.resample(frame(spark, [(5, same)] * 6 + [(None, same)] * 4), target, 50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert resampling.resample(frame(spark, []), target).count() == 0


@pytest.mark.parametrize("values", [list(range(5000)), [7] * 3000 + [9] * 10, [k * k % 977 for k in range(4000)]])
def test_cutoff_is_exact_however_rough_the_sketch(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    ordered = sorted(values)
    for k in (1, len(values) // 3, len(values)):
        want = ordered[k - 1]
        assert resampling.kth_smallest(rows, "v", k, accuracy=50, sortable=20) == (want, sum(v < want for v in values))


def plain_repeats(rows, length, keep_first):
    """By dictionary: spans of bytes in strings that start elsewhere, and what is left."""
    places, masks = {}, {i: np.zeros(len((t or "").encode()), bool) for i, t in rows}
    for i, t in sorted(rows):
        data = (t or "").encode()
        for k in range(len(data) - length + 1):
            places.setdefault(data[k:k + length], []).append((i, k))
    for starts in places.values():
        for i, k in (starts[1:] if keep_first else starts) if len(starts) > 1 else ():
            masks[i][k:k + length] = True
    out = {}
    for i, t in rows:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], masks[i].astype(int), [0]])))
        out[i] = ([tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer((t or "").encode(), np.uint8)[~masks[i]]))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("one_task", [None, 1])
def test_repeated_bytes_go(spark, monkeypatch, keep_first, one_task):
    rows = corpus()
    rows = [(i, t or "") for i, t in rows]
    if one_task:  # all groups count as too large for a task
        monkeypatch.setattr(repeats, "_MOST_BYTES", 200)
    got = repeats.remove_repeated_bytes(frame(spark, rows), 100, keep_first).collect()
    assert {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in got} == plain_repeats(rows, 100, keep_first)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_repeated_bytes_of_odd_rows(spark):
    draw = random.Random(5)
    text = prose(draw, 60)
    rows = [(None, text), (4, text), (4, text), (4, None), (None, None)]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeated_bytes(frame(spark, rows), 100).collect())
    n = len(text)
    assert got == [(0, 0, 0), (0, n, 0), (4, 0, 0), (4, n, n), (4, n, n)]
    assert repeats.remove_repeated_bytes(frame(spark, []), 100).count() == 0


def test_long_texts_are_cut_without_loss(monkeypatch):
    data = np.random.default_rng(1).integers(97, 123, 9000, np.uint8).tobytes().decode()
    whole = [np.concatenate(c) for c in zip(*repeats.stretches(pa.array([data]), 100))]
    monkeypatch.setattr(repeats, "_PART", 1000)
    parts = [np.concatenate(c) for c in zip(*repeats.stretches(pa.array([data]), 100))]
    covered = lambda s: [(k, c) for a, b, c in zip(*s[1:4]) for k in range(a, b + 1)]
    assert covered(whole) == covered(parts)


def test_previous_factors_against_plain_comparison():
    draw = np.random.default_rng(2)
    data = draw.integers(0, 2, 700, np.uint8)
    data[300:420] = data[100:220]
    places, length = np.arange(600), 100
    sizes, _ = repeats.previous_factors(data, places, length)

    def shared(a, b):
        same = data[a:a + length] == data[b:b + length]
        return int(np.argmin(same)) if not same.all() else length

    assert sizes.max(0).tolist() == [max((shared(k, j) for j in range(k)), default=0) for k in places.tolist()]
