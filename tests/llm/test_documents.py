"""Document operators against brute force, on small tables made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinemetric.llm import bpe, linededup, nearcopies, packing, repeats, rules, tokens

SCHEMA = "doc_id long, text string, n_bytes int, length string"  # the last two clash with operators' columns
SYLLABLES = "ka lo mi ten ru vas el ör qu ß ida non".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", ".", "\n"]) for _ in range(words))


def small_corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    docs: dict[int, str | None] = {i: prose(rng, rng.choice([3, 40, 200])) for i in range(40)}
    base, shared = prose(rng, 150), prose(rng, 60)
    for i in range(100, 130):  # near copies, each with other words changed
        words = base.split(" ")
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = prose(rng, 1).strip()
        docs[i] = " ".join(words)
    for i in range(200, 210):
        docs[i] = prose(rng, 30) + shared + prose(rng, 30)
        docs[i + 50] = docs[200]
    line = "A line that many documents share"
    docs |= {300 + i: f"{line} \nown {i}\n{line.upper()}\n\nshort" for i in range(5)}
    return docs | {400: None, 401: "", 402: " \t\n", 403: "one", 404: "one", 405: "x" * 3000, 406: "ab " * 2000, 407: "é" * 250, 408: "\r\n a  b c"}


CORPUS = small_corpus()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "a") for i, t in CORPUS.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def nameless(spark):
    return spark.createDataFrame([(None, "a row without an id " * 20, None, None), (1, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def files():
    return {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_packing(docs, empty, nameless, files):
    path = files["byte_bpe_50k.json"]
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, capacity=256), 256).collect()
    own = defaultdict(dict)
    for r in rows:
        own[r.doc_id][r.piece] = r
    for i, text in CORPUS.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = [own[i][k] for k in range(len(own[i]))]
        assert [x for p in pieces for x in np.frombuffer(p.ids, "<u4")] == ids
        assert [p.length for p in pieces[1:]] == [256] * (-(-len(ids) // 256) - 1)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0
    assert packing.pack(packing.token_pieces(nameless.union(nameless), path)).count() == 4


def test_best_fit_equals_one_document_at_a_time():
    rng = random.Random(3)
    for _ in range(50):
        lengths = sorted((rng.randint(1, 64) for _ in range(rng.randint(1, 300))), reverse=True)
        gaps = []
        for n in lengths:
            fitting = [g for g in gaps if g >= n]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 64) - n)
        places = packing.best_fit(Counter(lengths), 64)
        assert max(p[4] + (p[2] - p[1]) // p[3] for p in places) + 1 == len(gaps)


def test_line_dedup(docs, empty, nameless):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))
    holders = defaultdict(set)
    for i, text in CORPUS.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    found = {r.doc_id: r for r in linededup.dedup_lines(docs).collect()}
    for i, text in CORPUS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), i) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert any(r.n_dropped for r in found.values())
    assert linededup.dedup_lines(empty).count() == 0
    assert linededup.dedup_lines(nameless).count() == 2


def test_near_copies(docs, empty, nameless, monkeypatch):
    monkeypatch.setattr(nearcopies, "BLOCK", 1_000)  # so that groups are cut into several blocks
    sets = {}
    for i, text in CORPUS.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nearcopies.near_copy_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert nearcopies.near_copy_groups(empty).count() == 0
    assert nearcopies.near_copy_groups(nameless).count() == 2


def test_prefixes_hold_the_rarest_shingles(docs, monkeypatch):
    monkeypatch.setattr(nearcopies, "PART", 100)  # so that there are more parts than the least number
    sets = {i: nearcopies.shingles(text, 5).tolist() for i, text in CORPUS.items()}
    often = Counter(x for s in sets.values() for x in s)
    expected = {}
    for i, own in sets.items():
        prefix = sorted(own, key=lambda x: (often[x], x))[: len(own) - -(-len(own) * 80 // 100) + 1]
        expected[i] = {x for x in prefix if often[x] > 1}
    found = {r.doc_id: {x % (1 << 64) for x in r.prefix or ()} for r in nearcopies.prefixes(docs, 5, 80).collect()}
    assert found == expected and max(often.values()) > 3


def test_repeated_passages(docs, empty, nameless):
    data = {i: (text or "").encode() for i, text in CORPUS.items()}
    often = Counter(t[k : k + 200] for t in data.values() for k in range(len(t) - 199))
    for r in repeats.remove_repeats(docs).collect():
        text = data[r.doc_id]
        gone = {p for k in range(len(text) - 199) if often[text[k : k + 200]] > 1 for p in range(k, k + 200)}
        assert bytes(r.text) == bytes(c for p, c in enumerate(text) if p not in gone)
        assert {p for s in r.spans for p in range(s.start, s.end)} == gone and r.n_removed == len(gone)
    assert repeats.remove_repeats(empty).count() == 0
    assert repeats.remove_repeats(nameless).count() == 2


def test_word_tokenizer(docs, empty, files):
    path = files["word_bpe_49k.json"]
    library = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(CORPUS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(empty, path), path).count() == 0


def test_tokenizers_on_odd_texts(files):
    rng = random.Random(8)
    texts = ["<|endoftext|>a <|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ Σ", "é ́x", "don't I'LL '' ''s", "a\x1cb \x85 c​e", "日本語 😀", "  \n\n a \n"]
    texts += ["".join(rng.choices("aabbcdeeinthors'!. \n1é", k=rng.randint(1, 60))) for _ in range(1500)]
    for name, own in (("word_bpe_49k.json", bpe.word_tokenizer), ("byte_bpe_50k.json", tokens.byte_tokenizer)):
        library, own = Tokenizer.from_file(files[name]), own(files[name])
        for text in texts:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_tokenizers_on_all_characters(files):
    known = [chr(c) for c in [*range(0x32400), *range(0xE0000, 0xE0200)] if not 0xD800 <= c < 0xE000]
    texts = [" ".join(known), " ".join(f"a{c}b" for c in known), *(" ".join(c + mark for c in known) for mark in "\u0301\u0eba\u0c3c\u0327")]
    library, own = Tokenizer.from_file(files["word_bpe_49k.json"]), bpe.word_tokenizer(files["word_bpe_49k.json"])
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_white_space(files):
    library, own = Tokenizer.from_file(files["byte_bpe_50k.json"]), tokens.byte_tokenizer(files["byte_bpe_50k.json"])
    for text in (" " * 1_500_000 + "a", "b" + "\n \u2003" * 500_000 + "1", "\n" * 30_000 + "\x1c" + " " * 30_000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_quality_rules(docs, empty, spark):
    junk = spark.createDataFrame([(500 + i, " ".join(f"zz{k}%%%" for k in range(i, i + 40)), 1, "a") for i in range(20)], SCHEMA)
    trusted = docs.filter("doc_id < 40")
    found = {r.doc_id: r for r in rules.assess(docs.union(junk), trusted).collect()}
    for i, text in CORPUS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k : k + 8])].append(k)
        repeated = {p for at in windows.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not any(found[500 + i].kept for i in range(20))
    assert all(found[i].kept for i in range(40) if not found[i].base_failed)
    assert rules.assess(empty, empty).count() == 0 and rules.assess(docs, empty).count() == len(CORPUS)


def test_digest_of_kept_text_is_stable(docs):
    digest = lambda: hashlib.sha256(repr(sorted((r.doc_id, bytes(r.text)) for r in repeats.remove_repeats(docs.repartition(3)).collect())).encode()).hexdigest()
    assert digest() == digest()
