"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds words, and beginnings of words, that are far commoner in
documents labelled toxic.  A Levenshtein automaton intersected with the trie of
the lexicon finds misspelled terms while it reads a word once; its states are
built when first needed and kept.  Each find is weighed by the words around it:
quotation marks and reporting words lower it, words that address somebody raise
it.  A logistic curve, fitted on the sample, turns the sum into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEXICON_SIZE = 5_000
STEMS = (4, 5, 6, 7, 8)
SURE = 12.0
CLEAR = 3.5  # about 30 times commoner, which few terms of clean documents reach
WINDOW = 6
REPORTING = frozenset("said says quote quoted called wrote word term dit sagte dijo".split())
ADDRESSING = frozenset("you your you're tu toi vous du dich ihr usted eres".split())
QUOTES = frozenset("\"'“”„«»‘’")
EDGES = "\"'“”„«»‘’.,;:!?()[]{}*_-"


class FuzzyLexicon:
    """Terms (``word`` or ``stem*``) with a weight each; words of five letters or more match at distance 1."""

    def __init__(self, exact: dict[str, float], misspelled: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.word: dict[int, str] = {}
        self.stem: dict[int, str] = {}
        self.exact, self.misspelled = exact, misspelled
        for term in sorted(exact):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            (self.stem if term.endswith("*") else self.word)[node] = term
        self.states = {frozenset({(0, 0), *((n, 1) for n in self.children[0].values())}): 0}
        self.sets = list(self.states)
        self.moves: dict[tuple[int, str], int] = {}

    def move(self, state: int, letter: str) -> int:
        """The state after ``letter``; a state is a set of (trie node, errors so far)."""
        after: set[tuple[int, int]] = set()
        for node, errors in self.sets[state]:
            if (same := self.children[node].get(letter)) is not None:
                after.add((same, errors))
                if not errors:
                    after.update((n, 1) for n in self.children[same].values())  # a letter left out
            if not errors:
                after.add((node, 1))  # a letter too many
                after.update((n, 1) for n in self.children[node].values())  # another letter
        found = frozenset(after)
        if found not in self.states:
            self.states[found] = len(self.sets)
            self.sets.append(found)
        self.moves[state, letter] = self.states[found]
        return self.states[found]

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Terms that the word is, begins with (distance 0) or misspells (distance 1)."""
        found, state = [], 0
        for at, letter in enumerate(word, 1):
            state = self.moves[state, letter] if (state, letter) in self.moves else self.move(state, letter)
            reached = self.sets[state]
            if not reached:
                return found
            if at in STEMS:
                found += [(self.stem[n], 0) for n, errors in reached if not errors and n in self.stem]
        ends = {(self.word[n], errors) for n, errors in self.sets[state] if n in self.word}
        return found + [(term, e) for term, e in ends if not e or len(term) >= 5 and (term, 0) not in ends]

    def weight(self, word: str) -> float:
        """The weight of the heaviest match, 0 without one."""
        found = self.matches(word.lower().strip(EDGES))
        return max([0.0, *((self.misspelled if errors else self.exact)[term] for term, errors in found)])


def log_odds(toxic: pd.Series, clean: pd.Series, toxics: int, cleans: int) -> pd.Series:
    """How much commoner something is in toxic documents, in nats; 0 where that may be chance.

    Among millions of terms some share a label by accident, so the log
    likelihood ratio against an even spread must pass ``SURE``.
    """
    odds = np.log((toxic + 0.5) / (toxics + 1)) - np.log((clean + 0.5) / (cleans + 1))
    n, share = toxic + clean, toxics / (toxics + cleans)
    part = lambda k, p: k * np.log(np.maximum(k, 1) / (np.maximum(n, 1) * p))
    return odds.where((odds > 0) & (part(toxic, share) + part(clean, 1 - share) > SURE), 0.0)


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> FuzzyLexicon:
    """The ``size`` terms that tell labels apart best, from rows of doc_id, text and label.

    Copies of a text would make its every word a sign of its label, so of texts
    whose three smallest hashes of long words agree only one counts.
    """
    long_words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.length(w) > 5)
    hashes = F.array_sort(F.array_distinct(F.transform(long_words, lambda w: F.xxhash64(w))))
    signed = sample.withColumn("signature", F.when(F.size(hashes) > 2, F.slice(hashes, 1, 3)).otherwise(F.array(F.xxhash64("text"))))
    sample = signed.groupBy("signature").agg(F.min_by(F.struct("text", "label"), "doc_id").alias("one")).select("one.*")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return FuzzyLexicon({}, {})
    bare = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(EDGES)))
    terms = F.flatten(F.array(bare, *(F.transform(F.filter(bare, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEMS)))
    counted = sample.select("label", F.explode(F.array_distinct(terms)).alias("term")).filter("length(term) > 2").groupBy("term")
    counts = counted.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["weight"] = log_odds(batch["toxic"], batch["clean"], sizes[1], sizes[0])
            yield batch[batch["weight"] > CLEAR]

    best = counts.mapInPandas(rate, "term string, toxic long, clean long, weight double").orderBy(F.desc("weight"), "term").limit(size)
    exact = {r.term: r.weight for r in best.collect()}
    lexicon = FuzzyLexicon(exact, exact)

    def misspelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["term"] = [[t for t, errors in found if errors] if all(e for _, e in found) else [] for found in map(lexicon.matches, batch["term"])]
            yield batch.explode("term").dropna().astype({"toxic": int, "clean": int}).groupby("term", as_index=False)[["toxic", "clean"]].sum()

    # A misspelling that clean documents hold too is another word; one never seen counts half.
    near = counts.filter("term not like '%*'").mapInPandas(misspelled, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic"), F.sum("clean"))
    seen = {r[0]: float(log_odds(pd.Series([r[1]]), pd.Series([r[2]]), sizes[1], sizes[0])[0]) for r in near.collect()}
    return FuzzyLexicon(exact, {t: max(0.0, min(w, seen.get(t, w / 2))) for t, w in exact.items()})


def abuse(words: list[str], weights: dict[int, float]) -> float:
    """The sum of the weights, by place, each adjusted to the words around it."""
    total = 0.0
    for at, weight in weights.items():
        near = words[max(0, at - WINDOW) : at + WINDOW + 1]
        plain = {w.lower().strip(EDGES) for w in near}
        quoted = words[at][0] in QUOTES or any(w[0] in QUOTES for w in words[max(0, at - WINDOW) : at]) and any(w[-1] in QUOTES for w in words[at : at + WINDOW])
        total += weight * (0.5 if quoted or plain & REPORTING else 1.0) * (1.25 if plain & ADDRESSING else 1.0)
    return total


def measure(docs: DataFrame, lexicon: FuzzyLexicon) -> DataFrame:
    """doc_id, abuse (adjusted weight of all finds) and finds of every row."""
    most = 300_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}

        def look_up(word: str) -> float:
            weight = lexicon.weight(word)
            if len(known) < most and len(word) <= 64:
                known[word] = weight
            return weight

        for batch in batches:
            sums, finds = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").split()
                found = {i: x for i, w in enumerate(words) if (x := known[w] if w in known else look_up(w))}
                sums.append(abuse(words, found) if found else 0.0)
                finds.append(len(found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sums, pa.float64()), pa.array(finds, pa.int64())], ["doc_id", "abuse", "finds"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, abuse double, finds long")


def fit_curve(sums: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and constant of a logistic curve over log(1 + sum), by Newton's method with a weak prior."""
    x = np.column_stack([np.log1p(sums), np.ones(len(sums))])
    prior, beta = np.array([3.0, -2.0]), np.array([3.0, -2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - labels) + 0.1 * (beta - prior))
        beta = beta - step / max(1.0, float(np.abs(step).max()))
    return float(max(beta[0], 0.1)), float(beta[1])


def classify(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Learn from ``sample`` (doc_id, text, label; a bounded number of rows) and score every row of ``docs``.

    Returns doc_id, score (0 to 1) and finds (lexicon terms in the text).  Empty
    and null texts have no finds.  Repeated rows get equal scores; a sample
    without both labels gives an empty lexicon and low scores.
    """
    sample = sample.filter("text is not null")
    lexicon = learn_lexicon(sample)
    fitted = measure(sample, lexicon).join(sample.select("doc_id", "label"), "doc_id").select("abuse", "label").toPandas()
    slope, constant = fit_curve(fitted["abuse"].to_numpy(), fitted["label"].to_numpy())
    score = 1 / (1 + F.exp(-(slope * F.log1p("abuse") + constant)))
    return measure(docs, lexicon).select("doc_id", score.alias("score"), "finds")
