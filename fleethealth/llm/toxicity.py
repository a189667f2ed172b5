"""Toxicity from a lexicon matched with spelling errors, weighed by context.

The lexicon is a trie. Walking it with all edits a Levenshtein automaton allows gives one automaton
for all terms, whose states are made as texts need them. Each match is weighed by what surrounds
it: inside quotation marks or just after a word of reporting it counts apart from open abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.fitting import logistic_weights, sigmoid
from fleethealth.llm.samples import labelled_sample

EXACT, STEM, MISSPELLED = 1, 2, 3
_TOKENS = re.compile(r"[^\W\d_]+|[\"“”„«»]").findall
#: Words that announce someone else's words, in English, German, French and Spanish.
REPORTING = frozenset(["said", "says", "wrote", "writes", "called", "quote", "quoted", "word", "term",
                       "sagte", "schrieb", "nannte", "zitat", "wort", "begriff",
                       "écrit", "écrivait", "appelé", "citation", "mot", "terme",
                       "dijo", "escribió", "llamó", "cita", "palabra", "término"])
#: Marks further apart than this many words don't belong together, such as an inch sign and a later quotation.
QUOTATION = 40


class LexiconAutomaton:
    """Finds lexicon terms in words with up to ``edits`` inserted, missing or wrong letters.

    ``terms`` match whole words, and misspelled ones from ``fuzzy_length`` letters on; ``stems``
    match exact beginnings of words. A state is a set of (trie node, edits so far).
    """

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = (), edits: int = 1,
                 fuzzy_length: int = 5, limit: int = 500_000):
        self.edits, self.fuzzy_length, self.limit = edits, fuzzy_length, limit
        self.children: list[dict[str, int]] = [{}]
        self.length = [0]
        self.ends: dict[int, int] = {}
        for kind, words in ((EXACT, terms), (STEM, stems)):
            for word in words:
                node = 0
                for letter in word:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.length.append(self.length[node] + 1)
                    node = self.children[node][letter]
                self.ends.setdefault(node, kind)
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.found: dict[str, int] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving letters out."""
        todo = list(states)
        while todo:
            node, errors = todo.pop()
            if errors < self.edits:
                for child in self.children[node].values():
                    if (child, errors + 1) not in states:
                        states.add((child, errors + 1))
                        todo.append((child, errors + 1))
        return frozenset(states)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, errors in states:
            if letter in self.children[node]:
                after.add((self.children[node][letter], errors))
            if errors < self.edits:
                after.add((node, errors + 1))
                after.update((child, errors + 1) for child in self.children[node].values())
        return self._closed(after)

    def match(self, word: str) -> int:
        """EXACT, STEM, MISSPELLED, or 0 for none."""
        states, stem = self.start, 0
        for letter in word:
            key = (states, letter)
            states = self.steps.get(key)
            if states is None:
                if len(self.steps) >= self.limit:
                    self.steps.clear()
                states = self.steps[key] = self._step(*key)
            if not states:
                return stem
            if not stem and any(not e and self.ends.get(n) == STEM for n, e in states):
                stem = STEM
        kinds = [e for n, e in states if self.ends.get(n) == EXACT and (not e or self.length[n] >= self.fuzzy_length)]
        return stem if not kinds else EXACT if 0 in kinds else stem or MISSPELLED

    def matches(self, words: list[str]) -> list[int]:
        found = self.found
        if len(found) > self.limit:
            found.clear()
        for word in set(words).difference(found):
            found[word] = self.match(word)
        return [found[word] for word in words]


def _quoted(words: list[str]) -> np.ndarray:
    """Which words stand between two quotation marks that belong together."""
    inside = np.zeros(len(words), bool)
    opened = None
    for at, word in enumerate(words):
        if not word[0].isalpha():
            if opened is not None and at - opened <= QUOTATION + 1:
                inside[opened:at] = True
                opened = None
            else:
                opened = at
    return inside


def context_features(text: str | None, automaton: LexiconAutomaton, window: int = 10) -> list[float]:
    """Open matches by kind, reported matches, the most open matches within ``window`` words, all
    as logarithms, and whether any open match stands. Null and empty texts have zeros."""
    words = _TOKENS((text or "").lower())
    open_, reported, places, cue = [0, 0, 0, 0], 0, [], -window
    kinds = automaton.matches(words)
    if any(kinds):
        quoted = _quoted(words)
        for at, (word, kind) in enumerate(zip(words, kinds)):
            if word in REPORTING:
                cue = at
            elif kind and (quoted[at] or at - cue <= 3):
                reported += 1
            elif kind:
                open_[kind] += 1
                places.append(at)
    dense = first = 0
    for last, at in enumerate(places):
        while at - places[first] > window:
            first += 1
        dense = max(dense, last - first + 1)
    return [*np.log1p([*open_[1:], reported, dense]), float(open_[EXACT] + open_[STEM] > 0)]


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    stems: tuple[str, ...]
    weights: np.ndarray


def learn_lexicon(sample: DataFrame, least: int = 5, share: float = 0.9) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Words and word beginnings (5 letters or more) that mark toxic documents of ``sample``.

    A term occurs in ``least`` toxic documents or more, and ``share`` of the documents with it are
    toxic. The sample's size bounds the lexicon.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    whole = F.transform(words, lambda w: F.concat(w, F.lit(" ")))
    begun = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.substring(w, 1, n))
             for n in (5, 6, 7)]
    found = (sample.select("label", F.explode(F.array_distinct(F.concat(whole, *begun))).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= least) & (F.col("toxic") >= share * F.col("n")))
             .orderBy(F.desc("toxic"), "term").collect())
    terms = {r.term[:-1]: r.toxic for r in found if r.term.endswith(" ")}
    # A beginning says more than its words only if it is clearly more frequent than each of them.
    stems = [r.term for r in found if not r.term.endswith(" ")
             and r.toxic >= 1.5 * max((n for t, n in terms.items() if t.startswith(r.term)), default=0)]
    return tuple(terms), tuple(stems)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 10_000,
                 lexicon: Iterable[str] = ()) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample`` labelled documents (1 toxic, 0 not).

    ``lexicon`` adds terms of the caller's own. Without labels of both kinds, open matches of those
    terms alone decide.
    """
    rows = labelled_sample(docs, labels, label, sample)
    terms, stems = learn_lexicon(rows)
    terms = tuple(dict.fromkeys([*terms, *(t.lower() for t in lexicon)]))
    seen = (rows.select(_features_of(terms, stems)("text").alias("x"), "label",
                        F.xxhash64("doc_id", "text").alias("h"))
            .orderBy("h").limit(sample).toPandas())
    y = seen["label"].to_numpy(float)
    if len(set(y)) < 2:
        return ToxicityModel(terms, stems, np.array([0, 0, 0, 0, 0, 4.0, -2.0]))
    x = np.column_stack([np.array(seen["x"].tolist(), float), np.ones(len(y))])
    return ToxicityModel(terms, stems, logistic_weights(x, y, penalty=0.3))


def _features_of(terms: tuple[str, ...], stems: tuple[str, ...]):
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        automaton = _automaton(terms, stems)
        return pa.array([context_features(t.as_py(), automaton) for t in texts], pa.list_(pa.float64()))

    return features


_automata: dict[tuple, LexiconAutomaton] = {}


def _automaton(terms: tuple[str, ...], stems: tuple[str, ...]) -> LexiconAutomaton:
    """One automaton per process and lexicon, so words met before need no second walk."""
    if (terms, stems) not in _automata:
        _automata.clear()
        _automata[terms, stems] = LexiconAutomaton(terms, stems)
    return _automata[terms, stems]


def score_toxicity(docs: DataFrame, model: ToxicityModel, reject: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``reject`` on).

    Columns of these names are replaced. Null and empty texts have no matches and score low.
    """
    terms, stems, weights = model.terms, model.stems, model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        automaton = _automaton(terms, stems)
        x = np.array([context_features(t.as_py(), automaton) for t in texts], float).reshape(len(texts), -1)
        return pa.array(sigmoid(x @ weights[:-1] + weights[-1]) if len(x) else x.ravel())

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= reject).cast("int")))
