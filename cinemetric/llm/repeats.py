"""Removal of byte strings that occur more than once anywhere in a corpus.

A sparse suffix array replaces the full one.  Every ``LENGTH``-byte string
contains an anchor that depends on its content alone (the smallest hash of
``TOKEN`` bytes), so two equal strings have equal anchors at equal places, and
only the suffixes at anchors need sorting.  Their leading tokens are the
anchor's hash and the hash of all bytes in reach of it.  Sampled splitters
range-partition the suffixes by these tokens, each partition sorts its own by
one token after the other and compares neighbours.  Suffixes that agree in the
first token only, or touch a partition's border, are settled by comparing the
hashes of their single strings across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.store import stored

LENGTH = 200
TOKEN = 100
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
PLACES = (1 << 20) - 1


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 17)
            full = lambda base: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            cls.up, cls.down = full(BASE), full(pow(BASE, -1, 1 << 64))
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any part of a text in constant time."""

    def __init__(self, text: bytes):
        up, self.down = Powers.to(len(text) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[np.frombuffer(text, np.uint8)] * up[:-1], dtype=np.uint64)])

    def of(self, start, size) -> np.ndarray:
        return mixed((self.sums[start + size] - self.sums[start]) * self.down[start] + np.asarray(size, np.uint64))

    def all(self, size: int) -> np.ndarray:
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size] + np.uint64(size))


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: first token, second token, start of the first string, number of strings."""
    hashes = Hashes(text)
    tokens = hashes.all(TOKEN)
    found = []
    for low in range(0, len(text) - LENGTH + 1, PLACES // 2):
        part = tokens[low : low + PLACES // 2 + LENGTH - TOKEN]
        least = part & np.uint64(~PLACES & (1 << 64) - 1) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while 2 * span <= LENGTH - TOKEN + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - (LENGTH - TOKEN + 1 - span)], least[LENGTH - TOKEN + 1 - span :])
        found.append((least & np.uint64(PLACES)).astype(np.int64) + low)
    at = np.concatenate(found)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(starts, append=len(at))
    return tokens[at[starts]], hashes.of(starts, count + LENGTH - 1) + mixed((at[starts] - starts).astype(np.uint64)), starts, count


def suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes at anchors: token, reach (hashes), doc_id, start and count of the strings they stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows = [(i, anchors(t)) for i, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True) if len(t := (text or "").encode()) >= LENGTH]
                if rows:
                    tokens, reach, start, count = (np.concatenate(c) for c in zip(*(found for _, found in rows), strict=True))
                    ids = np.repeat([i for i, _ in rows], [len(found[0]) for _, found in rows])
                    arrays = [tokens.view(np.int64), reach.view(np.int64), ids, start.astype(np.int32), count.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["token", "reach", "doc_id", "start", "count"])

    return docs.select("doc_id", "text").mapInArrow(run, "token long, reach long, doc_id long, start int, count int")


def compare_neighbours(found: DataFrame) -> DataFrame:
    """Suffixes whose strings are repeated (``sure``) or may be, and one of each kind to compare those with (``open``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if own is None or not own.num_rows:
            return
        token, reach = own["token"].to_numpy(), own["reach"].to_numpy()
        group = np.concatenate([[True], token[1:] != token[:-1]])
        kind = group | np.concatenate([[True], reach[1:] != reach[:-1]])
        in_group, in_kind = np.cumsum(group) - 1, np.cumsum(kind) - 1
        kinds = np.bincount(in_group, weights=kind)
        kinds[[0, -1]] = 2  # may go on in the neighbouring partition
        sure = np.bincount(in_kind)[in_kind] > 1
        open_ = kind & (kinds[in_group] > 1)
        columns = [own["token"], own["doc_id"], own["start"], own["count"], pa.array(sure), pa.array(open_)]
        table = pa.table(columns, ["token", "doc_id", "start", "count", "sure", "open"])
        yield from table.filter(pa.array(sure | open_)).combine_chunks().to_batches()

    ranged = found.repartitionByRange("token", "reach", "doc_id", "start").sortWithinPartitions("token", "reach")
    return ranged.mapInArrow(run, "token long, doc_id long, start int, count int, sure boolean, open boolean")


def settle(texts: DataFrame) -> DataFrame:
    """Runs of repeated strings among the open ones: doc_id, start, count.

    ``texts`` has doc_id, text and ``open``, an array of (token, start, count,
    lanes).  Equal strings meet in one task by token and, where a token has very
    many suffixes, by a lane of their own hash.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["open"].to_pylist(), strict=True):
                hashes = Hashes(text.encode()) if marks else None
                for m in marks or ():
                    at = np.arange(m["start"], m["start"] + m["count"])
                    found = hashes.of(at, LENGTH)
                    lane = (found % np.uint64(m["lanes"])).astype(np.int64)
                    rows += [(m["token"], i, doc_id, at[lane == i].astype("<i4").tobytes(), found[lane == i].tobytes()) for i in np.unique(lane).tolist()]
            names = ["token", "lane", "doc_id", "places", "hashes"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(batch["doc_id"].to_numpy(), batch["places"].to_pylist(), batch["hashes"].to_pylist()) for batch in batches]
        if not own:
            return
        places = [p for _, ps, _ in own for p in ps]
        at = np.frombuffer(b"".join(places), "<i4")
        hashes = np.frombuffer(b"".join(h for _, _, hs in own for h in hs), np.uint64)
        ids = np.repeat(np.concatenate([i for i, _, _ in own]), [len(p) // 4 for p in places])
        _, kind, often = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = often[kind] > 1
        at, ids = at[twice], ids[twice]
        if not len(at):
            return
        order = np.lexsort((at, ids))
        at, ids = at[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] != at[:-1] + 1)]))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, [ids[first], at[first], np.diff(first, append=len(at)).astype(np.int32)])), ["doc_id", "start", "count"])

    packed = texts.mapInArrow(hashed, "token long, lane int, doc_id long, places binary, hashes binary")
    return packed.repartition("token", "lane").mapInArrow(repeated, "doc_id long, start int, count int")


def outward(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span with the rest of any UTF-8 character that its edges split."""
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    while inside(start):
        start -= 1
    while inside(end):
        end += 1
    return start, end


def remove_repeats(docs: DataFrame, lane_size: int = 2_000, whole_characters: bool = False) -> DataFrame:
    """Cut every byte out of the texts that a repeated string of ``LENGTH`` bytes covers.

    Takes doc_id (unique) and text.  Returns doc_id, text (binary: the bytes
    that remain, which may end inside a character), n_bytes, n_removed, and
    spans, an array of the (start, end) removed, maximal and in order; then the
    other columns of ``docs``, but for any of those names.  Strings are judged
    on the input, may overlap themselves and never cross documents.  A null
    text is empty; a row without a doc_id stays whole and is not compared.
    With ``whole_characters``, characters that a span splits go as well.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_bytes", "n_removed", "spans")]
    marks = stored(compare_neighbours(suffixes(docs.filter("doc_id is not null"))), "suffixes")
    docs = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("_others"))
    lanes = marks.filter("open").groupBy("token").agg(F.ceil(F.count("*") / lane_size).cast("int").alias("lanes")).filter("lanes > 1")
    open_ = (
        marks.filter("open").join(stored(lanes, "hot-tokens"), "token", "left")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list(F.struct("token", "start", "count", F.coalesce("lanes", F.lit(1)).alias("lanes"))).alias("open"))
    )
    # Both joins shuffle the texts alike, so Spark shuffles them once.
    with_texts = lambda other: docs.join(other, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    runs = marks.filter("sure").select("doc_id", "start", "count").unionByName(settle(with_texts(open_)))
    spans = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, texts, sizes, spans = batch.slice(low, 500), [], [], []
                for text, runs in zip(part["text"].to_pylist(), part["runs"].to_pylist(), strict=True):
                    data, own = (text or "").encode(), []
                    for start, end in sorted((r["start"], r["start"] + r["count"] - 1 + LENGTH) for r in runs or ()):
                        if own and start <= own[-1]["end"]:
                            own[-1]["end"] = max(end, own[-1]["end"])
                        else:
                            own.append({"start": start, "end": end})
                    gone = [outward(data, **s) if whole_characters else (s["start"], s["end"]) for s in own]
                    edges = [0, *(x for s in gone for x in s), len(data)]
                    texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                    sizes.append(len(data))
                    spans.append(own)
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                removed = [n - len(t) for n, t in zip(sizes, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind), part["_others"]],
                    ["doc_id", "text", "n_bytes", "n_removed", "spans", "_others"],
                )

    schema = f"doc_id long, text binary, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, _others {docs.schema['_others'].dataType.simpleString()}"
    done = with_texts(spans).mapInArrow(cut, schema)
    return done.select("doc_id", "text", "n_bytes", "n_removed", "spans", *(F.col("_others")[c].alias(c) for c in others))
