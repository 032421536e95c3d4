"""Vector codes and fingerprint groups against brute force, on rows made up for the test."""

import random

import numpy as np
import pytest
import xxhash

from cinemetric.llm import simhash, vectorcodes


def codes_of(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    width = len(vectors[min(vectors)]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for step in range(rounds + 1):
        distances = {i: [[sum((a - b) ** 2 for a, b in zip(x, y, strict=True)) for y in books[p]] for p, x in enumerate(c)] for i, c in cut.items()}
        codes = {i: [d.index(min(d)) for d in ds] for i, ds in distances.items()}
        for p in range(parts if step < rounds else 0):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if codes[i][p] == k]
                books[p][k] = [sum(c) // len(own) for c in zip(*own, strict=True)] if own else books[p][k]
    return {i: (codes[i], sum(map(min, distances[i]))) for i in cut}, books


@pytest.mark.parametrize("reach", [3, 300, vectorcodes.MOST])
def test_codes_equal_brute_force(spark, reach):
    rng = random.Random(reach)
    vectors = {i: [rng.randint(-reach, reach) for _ in range(12)] for i in range(60)} | {i: [i % 2] * 12 for i in range(60, 70)}
    odd = [(None, [1] * 12, 1), (100, None, 1), (101, [1, None] * 6, 1), (102, [1] * 11, 1), (103, [1] * 8, 1), (104, [], 1), (105, [1 << 40] * 12, 1)]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + odd, "vec_id long, v array<long>, error int")
    codes, books = vectorcodes.compress(table, parts=4, entries=9)
    expected, expected_books = codes_of(vectors, 4, 9, 2)
    assert {r.vec_id: (r.codes, r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books
    assert vectorcodes.compress(table.limit(0))[0].count() == 0


def test_products_of_long_integers_are_exact():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-(1 << 40), 1 << 40, (50, 7)), rng.integers(-(1 << 19), 1 << 19, (7, 20))
    assert (vectorcodes.exact_products(x, y) == x @ y).all()


def bits_of(text: str | None, size: int = 3) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int]) -> dict[int, int]:
    group = {}
    for i in sorted(prints):
        stack = [i] if i not in group else []
        while stack:
            x = stack.pop()
            group[x] = i
            stack += [j for j in prints if j not in group and (prints[x] ^ prints[j]).bit_count() <= 2]
    return group


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"word{i}" for i in range(300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "É one", 6: "é one"}
    for i in range(10, 90):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(300)] = f"other{rng.randrange(50)}"
        texts[i] = rng.choice([" ", "\n "]).join(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "One", 0), (None, "alone", 0)], "doc_id long, text string, fingerprint int")
    found = simhash.near_copy_groups(docs).collect()
    prints = {i: bits_of(t) for i, t in texts.items()}
    groups = groups_of(prints)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found if r.doc_id is not None} == {i: (prints[i], groups[i]) for i in texts}
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == ["3", "None"]
    assert simhash.near_copy_groups(docs.limit(0)).count() == 0


def test_all_close_fingerprints_meet_in_an_anchor(spark, monkeypatch):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(50)}
    centre = rng.getrandbits(64)
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints}
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}  # over 2,000 around one centre
    numbered = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in numbered.items()], "first long, fingerprint long")
    expected = groups_of(numbered)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    links = [(r.a, r.b) for r in simhash.close_links(table).collect()]
    assert all((numbered[a] ^ numbered[b]).bit_count() <= 2 for a, b in links)
    group = {i: i for i in numbered}
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == expected
