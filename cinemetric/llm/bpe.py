"""Exact byte-pair encoding in linear time, and decoding by an offset table.

A vocabulary with word ends is read from a tokenizer file.  Instead of merging
pairs one by one, the encoder looks up the longest token at every place of a
word with an Aho-Corasick automaton and puts tokens side by side, going back to
a shorter one where merging would not have left two neighbours apart.  That
test depends on the two tokens alone, so its answers form a table.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinemetric.llm.tokens import byte_alphabet

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LAST = 0xF0000  # added to the code point of a word's last symbol, which is another symbol than inside a word
NEVER = 1 << 40


class WordEncoder:
    """Token ids of one pre-token, given in the byte alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        symbols = lambda token: token[: -len(word_end) - 1] + chr(ord(token[-len(word_end) - 1]) + LAST) if token.endswith(word_end) else token
        self.ids = {symbols(token): i for token, i in vocabulary.items()}
        self.text = {i: token for token, i in self.ids.items()}
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> (rank, token)
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> (rank, left, right)
        for rank, (left, right) in enumerate(merges):
            a, b = vocabulary[left], vocabulary[right]
            token = vocabulary[left + right]
            self.merged[a, b] = (rank, token)
            self.parts.setdefault(token, (rank, a, b))
        self.size = {i: len(token) for token, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.apart = functools.lru_cache(1 << 18)(self.stay_apart)
        self.shorter = functools.lru_cache(1 << 17)(self.longest_prefix)

    def edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """What touches the token's left (1) or right (2) edge over time: (piece, made at rank, merged at rank)."""
        pieces, until = [], NEVER
        while parts := self.parts.get(token):
            pieces.append((token, parts[0], until))
            until, token = parts[0], parts[side]
        return [*pieces, (token, -1, until)]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging by rank, leftmost first, never joins across the border of two tokens."""
        for a, a_made, a_until in self.edge(left, 2):
            for b, b_made, b_until in self.edge(right, 1):
                rank = self.merged.get((a, b), (NEVER, 0))[0]
                if a_made <= b_until and b_made < a_until and rank < a_until and rank <= b_until and rank < NEVER:
                    return False
        return True

    def longest_prefix(self, token: int) -> int | None:
        text = self.text[token]
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def encode(self, word: str) -> list[int]:
        word = word[:-1] + chr(ord(word[-1]) + LAST)
        size, apart = self.size, self.apart
        longest = [-1] * len(word)
        for end, token in self.automaton.iter(word):
            start = end - size[token] + 1
            longest[start] = token  # ends only grow, so the last is the longest
        out: list[int] = []
        dead, at, token = set(), 0, longest[0]
        while True:
            end = at + size[token]
            if end not in dead and (not out or apart(out[-1], token)):
                out.append(token)
                at = end
                if at == len(word):
                    return out
                token = longest[at]
                continue
            while (shorter := self.shorter(token)) is None:
                dead.add(at)
                token = out.pop()
                at -= size[token]
            token = shorter


class Remembered(dict):
    """What ``compute`` gives for a text, kept for the first ``most`` short texts."""

    def __init__(self, compute, most: int = 200_000):
        self.compute, self.most = compute, most

    def __missing__(self, text: str):
        found = self.compute(text)
        if len(self) < self.most and len(text) <= 64:
            self[text] = found
        return found


class WordTokenizer:
    """Lower-cased words without white space, as the file's normalizer and split pattern define them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.rules = Tokenizer.from_file(path)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        words = {token: i for token, i in model["vocab"].items() if token not in self.special}
        self.encoder = WordEncoder(words, [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.words = regex.compile(WORD_PATTERN)
        self.word_ids = Remembered(self.encode_word)
        self.chunks = Remembered(self.encode_chunk)

    def encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isalnum()):
            word = "".join(map(self.letters.__getitem__, word.encode()))
        return array("i", self.encoder.encode(word)).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        if "<" in chunk and len(parts := self.special_pattern.split(chunk)) > 1:
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.encode_chunk(p) for p in parts)
        if not chunk.isascii():
            # The file's own rules, as their tables of letters and marks are those the ids were made with.
            pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(chunk))
            return b"".join(array("i", self.encoder.encode(piece)).tobytes() for piece, _ in pieces)
        lower = chunk.lower()
        if lower.isalpha():
            return self.word_ids[lower]
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(lower)))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))


class TokenTexts:
    """The texts of all tokens of a file, one after the other."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        by_id = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        tokens = [(by_id.get(i, "") + " ").encode() for i in range(max(by_id) + 1)]
        self.table = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.cumsum([0, *map(len, tokens)])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts side by side with single spaces, special ones included."""
        if not len(ids):
            return ""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        return self.table[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()[:-1].decode()


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python process."""
    return WordTokenizer(path)


@functools.lru_cache(maxsize=2)
def token_texts(path: str) -> TokenTexts:
    """One table per file and Python process."""
    return TokenTexts(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of whole texts: doc_id, ids (array of int); a null or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [own.encode(text or "") for text in part["text"].to_pylist()]
                offsets = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text`` to rows of doc_id and ids; null ids have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = token_texts(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [own.decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
