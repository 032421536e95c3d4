"""Periodic runs of words against brute force, on texts made up for the test."""

import random
import re

import numpy as np

from cinemetric.llm import periodic


def runs_of(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every maximal stretch with its smallest period, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def small_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a b c d e f " * 2, "A a " * 20, "x y " * 15, "  " * 14]
    for _ in range(120):
        words = [f"w{rng.randrange(rng.choice([2, 3, 50]))}" for _ in range(rng.choice([10, 40, 160]))]
        if rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 30)
            words = words[:start] + (words[start : start + period] * 20)[: rng.randint(1, 200)] + words[:5]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + [" ".join(f"w{i % 700}" for i in range(5000)), "same " * 30_000]


def test_runs_equal_brute_force(spark):
    texts = small_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "b " * 12, None), (3, "b " * 12, None)], "doc_id long, text string, runs string")
    found = periodic.periodic_runs(docs).collect()
    assert len(found) == len(texts) + 2
    assert [len(r.runs) for r in found if r.doc_id is None or r.doc_id == 3] == [0, 1, 1]
    by_id = {r.doc_id: r for r in found[: len(texts)]}
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in by_id[i].runs] == runs, text
        assert by_id[i].n_words == len(words)
        assert by_id[i].text == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert [tuple(r) for r in by_id[len(texts) - 1].runs] == [(0, 30_000, 1)]


def test_a_passage_that_ends_one_text_and_starts_the_next_is_no_run():
    passage, rest = np.arange(50), np.arange(100, 160)
    for shift in range(50):
        other = np.arange(200, 200 + shift)
        assert not len(periodic.find_runs([other, np.append(rest, passage), np.append(passage, rest + 100)], 12))


def test_report_names_the_first_of_the_longest_runs(spark):
    text = "a b " * 10 + "x " + "c d e f g " * 4 + "y"
    docs = spark.createDataFrame([(1, text), (2, "no run here")], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic.run_report(docs).collect()}
    assert found[1][1:6] == (2, 0, 20, 2, 10_000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert periodic.run_report(docs.limit(0)).count() == 0
