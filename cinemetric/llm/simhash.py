"""Groups of near copies by short fingerprints of their word shingles.

Similar texts get 64-bit fingerprints that differ in few bits.  To find all
pairs within ``DISTANCE`` = 2 bits, a fingerprint is cut into two halves, one of
which then differs in one bit at most.  The anchors of a half are the words of a
perfect Hamming code on 31 of its 32 bits: every half is within one bit of an
anchor, so two halves one bit apart are both within two bits of the anchor
nearest to either.  Each fingerprint goes to the 16 (or 1) anchors that near in
both halves, and is compared only with others there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.components import connected_components
from cinemetric.llm.store import stored

SEED = 42
DISTANCE = 2
BLOCK = 2_048  # fingerprints of one anchor in a task
FEW = 8  # anchors with so many fingerprints or fewer are compared all at once
PLACES = np.arange(32, dtype=np.uint32)


def fingerprint(text: str | None, size: int) -> int:
    """Bit by bit the majority of the hashes of all runs of ``size`` words; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(size, len(words))
    first, last = np.append(0, ends[:-size]).tolist(), (ends[size - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a half and an anchor within two bits of it: index of the half, anchor.

    Bit 0 of a half is ignored.  A word belongs to the code if the places of its
    ones cancel out under XOR; what they leave is the place of the bit to flip.
    """
    bits = (halves[:, None] >> PLACES) & np.uint32(1)
    left = np.bitwise_xor.reduce(bits * PLACES, axis=1)
    other = left[:, None] ^ PLACES  # flipping a place and its other one leads to an anchor
    index, place = np.nonzero((PLACES < other) | ((left == 0)[:, None] & (PLACES == 0)))
    flipped = (np.uint32(1) << PLACES[place]) ^ (np.uint32(1) << other[index, place])
    return index, (halves[index] ^ flipped) & ~np.uint32(1)


def anchored(prints: DataFrame) -> DataFrame:
    """``prints`` (first, fingerprint) once for each anchor near either half: anchor, first, fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy().view(np.uint64)
            for side in (0, 1):
                index, anchor = anchors((whole >> np.uint64(32 * side)).astype(np.uint32))
                # Anchors have no bit 0, which tells the halves apart.
                yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int64) + side), batch["first"].take(pa.array(index)), batch["fingerprint"].take(pa.array(index))], ["anchor", "first", "fingerprint"])

    return prints.select("first", "fingerprint").mapInArrow(run, "anchor long, first long, fingerprint long")


def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DISTANCE


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links between close fingerprints that connect all that are connected, one less than there are in each group."""
    waiting, links = np.arange(len(prints)), []
    while len(waiting):
        stack, waiting = [waiting[0]], waiting[1:]
        while stack and len(waiting):
            x = stack.pop()
            near = close(prints[waiting], prints[x])
            found, waiting = waiting[near], waiting[~near]
            stack += found.tolist()
            links += [(x, y) for y in found.tolist()]
    return links


def links_within(group: np.ndarray, first: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links between close fingerprints of equal ``group``; the groups are sorted."""
    starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(starts, append=len(group))
    left, right = [], []
    small = np.repeat(sizes <= FEW, sizes)
    for step in range(1, FEW):
        i = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
        i = i[close(prints[i], prints[i + step])]
        left.append(i)
        right.append(i + step)
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        pairs = np.array(spanning_links(prints[start : start + size]), np.int64).reshape(-1, 2) + start
        left.append(pairs[:, 0])
        right.append(pairs[:, 1])
    return pa.RecordBatch.from_arrays([pa.array(first[np.concatenate(s)]) for s in (left, right)], ["a", "b"])


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ``first`` ids of all fingerprints within ``DISTANCE`` bits of each other.

    ``prints`` has first and fingerprint, both without repeats.  Where an anchor
    has more than ``BLOCK`` fingerprints, they are dealt into blocks, and every
    pair of blocks is a task of its own.
    """
    near = anchored(prints)
    hot = near.groupBy("anchor").agg(F.ceil(F.count("*") * 2 / BLOCK).cast("int").alias("blocks")).filter("blocks > 2")
    dealt = (
        near.join(stored(hot, "hot-anchors"), "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .filter("blocks = 1 or own <> other")  # a pair of blocks compares each of them within itself, too
    )
    tile = F.struct("anchor", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    keyed = dealt.select(F.xxhash64(tile).alias("tile"), "first", "fingerprint").repartition("tile").sortWithinPartitions("tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)]
        for batch in batches:
            own = batch["tile"].to_numpy(), batch["first"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            held = [np.concatenate(pair) for pair in zip(held, own, strict=True)]
            done = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if done:  # the last tile may go on in the next batch
                yield links_within(*(column[:done] for column in held))
                held = [column[done:] for column in held]
        if len(held[0]):
            yield links_within(*held)

    return keyed.mapInArrow(run, "a long, b long")


def near_copy_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): doc_id, fingerprint (long), component_id.

    Documents link when their fingerprints differ in ``DISTANCE`` bits or fewer;
    ``component_id`` is the smallest doc_id reachable by links.  Texts without
    words have fingerprint 0 and link like any other.  Rows that repeat a doc_id
    are judged by their own texts.  A row without a doc_id gets the group of its
    fingerprint, if a document with an id has the same one, else none.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    distinct = stored(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = connected_components(close_links(distinct))
    placed = distinct.join(groups, F.col("first") == F.col("id"), "left").select("fingerprint", "copies", F.coalesce("component", "first").alias("component_id"))
    placed = stored(placed, "fingerprint-groups")
    # Fingerprints that a thousandth of all rows or more share are a thousand at most: those are broadcast, so no task gathers their rows.
    many = placed.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(placed.filter(F.col("copies") * 1000 >= many).drop("copies"))
    rest = prints.join(common, "fingerprint", "left_anti").join(placed.drop("copies"), "fingerprint", "left")
    return prints.join(common, "fingerprint").unionByName(rest).select("doc_id", "fingerprint", "component_id")
