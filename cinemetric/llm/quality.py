"""Quality scores from learned subword vectors.

A text is the average of learned vectors, one for each hashed word and
character n-gram, followed by a softmax over the two labels.  The vectors are
fitted by stochastic gradient descent in NumPy on a bounded sample.  For two
labels the softmax depends only on how far each vector leans to one of them,
so scoring adds up one number per word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 17
SIZE = 8
LONG = 64  # bytes from which a word's n-grams are hashed together
CRC = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)


def gram_hashes(data: bytes, n: int) -> np.ndarray:
    """The CRC-32 of every run of ``n`` bytes."""
    letters = np.frombuffer(data, np.uint8)
    found = np.full(len(letters) - n + 1, 0xFFFFFFFF, np.uint32)
    for i in range(n):
        found = CRC[(found ^ letters[i : i + len(found)]) & 0xFF] ^ (found >> 8)
    return ~found


def subwords(word: str, previous: str = "") -> list[int] | np.ndarray:
    """Hash buckets of a word, its character 3- and 4-grams and, after an equal word, of the repetition."""
    marked = f"<{word}>".encode("utf-8", "replace")
    if len(marked) > LONG:  # scripts without spaces, encoded data
        repeated = np.zeros(8 if word == previous else 0, np.int64)
        whole = np.array([zlib.crc32(marked)], np.int64)
        return np.concatenate([whole % BUCKETS, *(gram_hashes(marked, n).astype(np.int64) % BUCKETS for n in (3, 4)), repeated])
    grams = [marked, *(marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1))]
    return [zlib.crc32(g) % BUCKETS for g in grams] + [0] * (8 if word == previous else 0)


def document_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their shares."""
    words = text.split()
    buckets: Counter[int] = Counter()
    for (word, previous), n in Counter(zip(words, ["", *words], strict=False)).items():
        for b in subwords(word, previous):
            buckets[b] += n
    total = max(1, sum(buckets.values()))
    return np.fromiter(buckets.keys(), np.int64, len(buckets)), np.fromiter(buckets.values(), np.float32, len(buckets)) / total


def fit(examples: list[tuple[str, int]], epochs: int = 3, rate: float = 0.5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on (text, label); returns how far each bucket leans to label 1, and a constant."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    if not examples:
        return np.zeros(BUCKETS, np.float32), 0.0
    features = [document_buckets(text) for text, _ in examples]
    sizes = np.bincount([y for _, y in examples], minlength=2)
    weight = len(examples) / 2 / np.maximum(1, sizes)  # so that a rare label counts as much
    for epoch in range(epochs):
        for i in rng.permutation(len(examples)):
            (buckets, shares), y = features[i], examples[i][1]
            average = shares @ vectors[buckets]
            scores = output @ average + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[y] -= 1
            error *= rate * (1 - epoch / epochs) * min(4.0, weight[y])
            # All n-grams of a text move alike, each by its share of the square sum.
            step = shares[:, None] / max(float(shares @ shares), 1e-6) * (error @ output) * 0.2
            output -= np.outer(error, average)
            bias -= 0.1 * error
            vectors[buckets] -= step
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def score(docs: DataFrame, lean: np.ndarray, constant: float) -> DataFrame:
    """doc_id and the probability of label 1 for every row; a text without words gets that of the constant alone."""
    most = 300_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, int]] = {}
        repeat = float(lean[0]) * 8

        def add(word: str) -> tuple[float, int]:
            buckets = subwords(word)
            found = float(lean[buckets].sum()), len(buckets)
            if len(known) < most and len(word) <= 64:
                known[word] = found
            return found

        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                words, total, n = (text or "").split(), 0.0, 0
                for value, size in [known.get(w) or add(w) for w in words]:
                    total += value
                    n += size
                repeats = sum(map(str.__eq__, words[1:], words))
                total, n = total + repeats * repeat, n + 8 * repeats
                scores.append(1 / (1 + np.exp(-np.clip(total / max(1, n) + constant, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def classify(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Fit on ``sample`` (text and label, a bounded number of rows) and score every row of ``docs``.

    Returns doc_id and score (0 to 1).  Repeated rows get equal scores; without
    a sample every score is one half.
    """
    rows = sample.select("doc_id", "text", "label").collect()  # bounded by the sample's own limit
    lean, constant = fit([(r.text or "", r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))])
    return score(docs, lean, constant)
