"""Periodic runs of words: stretches in which a text repeats itself at once.

A run with period p and at least 2p words contains two neighbouring multiples
of p, so comparing the words at those grid places, for every p, meets every run
after about n log n looks.  Where they agree, the stretch is extended both ways.
Few extensions go beyond ``SPAN`` words; the rest are looked up: only suffixes at
a difference cover are sorted, any two places reach members of it after the same
few words, and a table of range minima over neighbouring suffixes tells how far
those agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 13
COVER = np.array([0, 1, 3, 9])  # every difference modulo SPAN is that of two members
CHUNK = 1 << 18  # words of short texts that are searched together
PAIRS = 1 << 20  # grid places held at once

_member = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
# Words from places with remainders i and j until both reach the cover.
SHIFT = np.array([[next(d for d in range(SPAN) if _member[i + d] and _member[j + d]) for j in range(SPAN)] for i in range(SPAN)])


def padded(words: np.ndarray) -> np.ndarray:
    """``words`` and enough values that occur nowhere else for every look ahead."""
    return np.concatenate([words, words.max() + 1 + np.arange(2 * SPAN)])


def few_equal(words: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from both places on are equal, up to ``SPAN``."""
    same, count = np.ones(len(i), bool), np.zeros(len(i), np.int64)
    for step in range(SPAN):
        same &= words[i + step] == words[j + step]
        count += same
    return count


class Extensions:
    """How many words from two places on are equal, if ``SPAN`` or more are.

    ``words`` is padded, and every text in it ends with a value of its own.
    """

    def __init__(self, words: np.ndarray):
        cycles = (len(words) - SPAN) // SPAN
        places = (SPAN * np.arange(cycles)[:, None] + COVER).ravel()
        rank = np.zeros(len(places), np.int64)
        for step in range(SPAN):
            rank = np.unique(rank * (words.max() + 1) + words[places + step], return_inverse=True)[1]
        # The place SPAN words on is a member too, len(COVER) entries later, so the known length doubles.
        ranks, step = [rank], len(COVER)
        while rank.max() + 1 < len(rank):
            later = np.zeros_like(rank)
            later[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            ranks.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(ranks))):
            same = ranks[level][a] == ranks[level][b]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        equal = SPAN * ((a - order[:-1]) // len(COVER)) + few_equal(words, places[a], places[b])
        self.least, width = [equal.astype(np.int32)], 1
        while 2 * width <= len(equal):
            self.least.append(np.minimum(self.least[-1][:-width], self.least[-1][width:]))
            width *= 2

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = SHIFT[i % SPAN, j % SPAN]
        entry = lambda at: self.rank[len(COVER) * (at // SPAN) + np.searchsorted(COVER, at % SPAN)]
        a, b = entry(i + shift), entry(j + shift)
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        equal = np.empty(len(i), np.int64)
        for k in np.unique(level).tolist():
            of = level == k
            equal[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        return shift + equal


def grid_pairs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i with equal words at i and i + period, both on the period's grid, in blocks.

    Texts lie in ``words`` by ascending size, so those too short for a period are left out.
    """
    longest = int(sizes[-1]) if len(sizes) else 0
    enough = np.searchsorted(sizes, np.maximum(shortest, 2 * np.arange(1, longest // 2 + 1)))
    places, periods, held = [], [], 0
    for period, text in enumerate(enough.tolist(), 1):
        if text == len(sizes):
            continue
        low = int(starts[text])
        grid = words[low::period]
        hits = np.flatnonzero(grid[1:] == grid[:-1])
        if len(hits):
            places.append(low + hits * period)
            periods.append(np.full(len(hits), period))
            held += len(hits)
        if held > PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """``runs`` (start, length, period) with one row for each stretch, that of its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]


def find_runs(texts: list[np.ndarray], shortest: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period; words are numbers from 0."""
    order = np.argsort([len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[k]) for k in order])
    starts = np.cumsum(sizes + 1) - sizes
    text_at = np.append(np.repeat(np.arange(len(texts)), sizes + 1), len(texts))
    first_free = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    words = np.empty(len(text_at), np.int64)
    borders = np.append(starts - 1, len(words) - 1)  # a value of its own before each text and at the end
    words[borders] = first_free + np.arange(len(borders))
    inner = np.ones(len(words), bool)
    inner[borders] = False
    words[inner] = np.concatenate([texts[k] for k in order])
    onward, backward = padded(words), padded(words[::-1])

    found, built_for = [np.empty((0, 3), np.int64)], None
    for i, period in grid_pairs(words, starts, sizes, shortest):
        inside = text_at[i] == text_at[i + period]  # equal words of two texts are no repeat
        i, period = i[inside], period[inside]
        j = i + period
        after, before = few_equal(onward, i, j), few_equal(backward, len(words) - i, len(words) - j)
        long_enough = lambda: after + before + period >= np.maximum(shortest, 2 * period)
        open_ = (after == SPAN) | (before == SPAN)
        of = open_ | long_enough()
        i, j, period, after, before, open_ = (x[of] for x in (i, j, period, after, before, open_))
        if open_.any():
            chosen = np.unique(text_at[i[open_]])
            if not np.array_equal(chosen, built_for):
                part = np.isin(text_at, chosen)
                part[-1] = True
                built_for, place, part_words = chosen, np.cumsum(part) - 1, words[part]
                ways = Extensions(padded(part_words)), Extensions(padded(part_words[::-1]))
            of = after == SPAN
            after[of] = ways[0](place[i[of]], place[j[of]])
            of = before == SPAN
            before[of] = ways[1](len(part_words) - place[i[of]], len(part_words) - place[j[of]])
        of = long_enough()
        found.append(smallest_periods(np.stack([i - before, before + period + after, period], axis=1)[of]))
    runs = smallest_periods(np.concatenate(found))
    text = text_at[runs[:, 0]]
    rows = np.stack([order[text], runs[:, 0] - starts[text], runs[:, 1], runs[:, 2]], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Runs of repeated words in every row of ``docs`` (doc_id, text), and the text without the repeats.

    A run is a stretch of words with smallest period p (words p apart are equal)
    and at least ``shortest`` and 2p words, which no neighbouring word extends.
    Words are what ASCII white space separates; letter case counts.  Returns
    doc_id, n_words, runs (array of start, length and period, in that order)
    and text: the words that lie in no run beyond its first p words, joined by
    single spaces.  Rows are judged one by one, so null or repeated ids do not
    matter; a null text has no words.  Other columns are left out.
    """

    def search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        words = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0]
        edges = np.cumsum([0] + [len(t) for t in texts])
        rows = find_runs([words[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], shortest)
        kept = np.zeros(len(words) + 1, np.int64)
        first = edges[rows[:, 0]] + rows[:, 1]
        np.add.at(kept, first + rows[:, 3], 1)
        np.add.at(kept, first + rows[:, 2], -1)
        kept = np.cumsum(kept) == 0
        repeats = set(rows[:, 0].tolist())
        shorter = [b" ".join(compress(t, kept[edges[k] : edges[k + 1]].tolist()) if k in repeats else t) for k, t in enumerate(texts)]
        structs = pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(len(texts) + 1)), pa.int32()), structs)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(np.diff(edges)), runs, pa.array(shorter, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "text"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode().split())  # of bytes: ASCII white space only
                held += len(texts[-1])
                if held > CHUNK:
                    yield search(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield search(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the text without repeats.

    Of equally long runs the first counts; without runs its columns are null.
    ``exponent_milli`` is length / period in thousandths.
    """
    found = periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), r["period"].alias("period"))))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best")["back"]).alias("start"), F.col("best")["length"].alias("length"), F.col("best")["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
