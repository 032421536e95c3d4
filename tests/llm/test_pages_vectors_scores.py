"""Archives, vector search and classifiers on small tables made up for the tests."""

import hashlib
import random
import zlib

import numpy as np

from cinemetric.llm import nearest, quality, toxicity, warc

PAGES = "page_id long, url string, html string, record_type string"


def test_archives_round_trip(spark):
    big = "ünï\r\n\r\nWARC/1.1\r\n" * 20_000
    html = {1: "a" * 99, 2: "a" * 99, 3: "b" * 100, 4: "b" * 100, 5: None, 6: "", 7: big, 8: big, 9: "0\r\n\r\n" * 50, 10: "b" * 100}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/ {i}\n", t, "x") for i, t in html.items()] + [(None, None, "lost", "x")], PAGES)
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert found.keys() == html.keys()
    for i, text in html.items():
        data = (text or "").encode()
        first = min(k for k, t in html.items() if t == text) if len(data) >= 100 else i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_broken_segments_have_no_payload(spark):
    schema = "record_id string, record_type string, refers_to string, origin_id string, segment int, total_length long, block binary"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    body = b"3;x=y\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    n = len(head + body)
    part = lambda name, k, total, block: (f"{name}{k}", "response" if k == 1 else "continuation", None, name, k, total, block)
    rows = [part("good", 2, n, body), part("good", 1, None, head), part("short", 1, None, head), part("short", 2, n + 1, body)]
    rows += [part("gap", 1, None, head), part("gap", 3, n, body), ("bad", "response", None, "bad", None, None, head + b"zz\r\nabc"), ("plain", "response", None, "plain", None, None, b"HTTP/1.1 200 OK\r\n\r\nhi")]
    found = {r.record_id: r.payload and bytes(r.payload) for r in warc.reassemble(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"good": b"abcde", "short": None, "gap": None, "bad": None, "plain": b"hi"}


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 150)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (700, 6))
    vectors[100:300] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = sorted(map(tuple, nearest.top_products(table, table.filter("vec_id % 50 = 0")).collect()))
    expected = []
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert found == expected
    assert nearest.top_products(table.limit(0), table.limit(0)).count() == 0


def sample_of(spark, marked: str, plain: str):
    """Invented texts of random letters; those with label 1 hold a marker word."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        words[rng.randrange(30)] = marked if i % 2 else plain
        rows.append((i, " ".join(words), i % 2))
    return spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, label int")


def test_toxicity_on_held_out_texts(spark):
    sample = sample_of(spark, "grumblefink", "harmless")
    found = toxicity.classify(sample, sample.filter("doc_id % 5 <> 0")).join(sample, "doc_id").collect()
    assert len(found) == 402 and all((r.score >= 0.5) == bool(r.label) for r in found if r.doc_id % 5 == 0)
    misspelled = spark.createDataFrame([(1, "you grumbelfink grumblfink"), (2, "he is a grumblefin k"), (3, "harmless")], "doc_id long, text string")
    scores = {r.doc_id: r.finds for r in toxicity.classify(misspelled, sample).collect()}
    assert scores == {1: 2, 2: 1, 3: 0}  # swapped letters are two changes, but the beginning is a term as well
    assert toxicity.classify(sample, sample.limit(0)).filter("score < 0.5").count() == 402


def test_fuzzy_lexicon_equals_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(6)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 7))) for _ in range(30)}
    lexicon = toxicity.FuzzyLexicon(dict.fromkeys(terms, 2.0), dict.fromkeys(terms, 1.0))
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 8)))
        expected = {(t, d) for t in terms if (d := distance(word, t)) == 0 or d == 1 and len(t) >= 5}
        assert set(lexicon.matches(word)) == expected


def test_quotation_weighs_less_than_address():
    score = lambda text, at: toxicity.abuse(text.split(), {at: 1.0})
    assert score('he said "fool" to them', 2) < score("a fool is here", 1) < score("you are a fool", 3)


def test_long_words_count_whole():
    for word in ("x" * 80 + "end", "文字" * 50 + "終"):
        data = f"<{word}>".encode()
        grams = [data, *(data[i : i + n] for n in (3, 4) for i in range(len(data) - n + 1))]
        expected = [zlib.crc32(g) % quality.BUCKETS for g in grams]
        assert list(quality.subwords(word)) == expected and list(quality.subwords(word, word)) == expected + [0] * 8
        assert sum(quality.document_buckets(word)[1]) > 0.999


def test_quality_on_held_out_texts(spark):
    sample = sample_of(spark, "wonderfully", "%%%%%%%%%%%").filter("text <> ''")
    found = quality.classify(sample, sample.filter("doc_id % 3 <> 1")).join(sample, "doc_id").filter("doc_id % 3 = 1").collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in found) >= 0.95 * len(found)
    assert quality.classify(sample.limit(0), sample.limit(0)).count() == 0
