"""Compression of vectors to one small code per part, with exact integer arithmetic.

Every part of a vector is replaced by the number of its nearest codebook entry.
Distances come from matrix products in floating point, which are fast but exact
only below 2**53: one factor is broken into limbs so short that no product
reaches that, and the limbs' products are put together again as 64-bit integers.
So all machines give the same codes, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.store import stored

ROWS = 2_048  # vectors whose distances are held at once
MOST = 1 << 24  # largest absolute component
LONGEST = 1 << 12  # components of a vector; with MOST, squared distances stay below 2**63


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y`` of (stacks of) integer matrices, exact if the results fit into 64 bits."""
    bits = lambda a: int(np.abs(a).max(initial=0)).bit_length()
    room = 53 - bits(y) - x.shape[-1].bit_length()
    real, total = y.astype(np.float64), 0
    for low in range(0, bits(x) + 1, room):
        # The last limb keeps the sign.
        limb = x >> low if low + room > bits(x) else (x >> low) & ((1 << room) - 1)
        total = total + ((limb.astype(np.float64) @ real).astype(np.int64) << low)
    return total


def nearest_entries(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry and squared distance to it; of equally near ones the first.

    ``x`` is (part, vector, component) and ``books`` (part, entry, component).
    """
    distance = (books**2).sum(axis=2)[:, None, :] - 2 * exact_products(x, books.transpose(0, 2, 1))
    codes = distance.argmin(axis=2)
    return codes, np.take_along_axis(distance, codes[:, :, None], axis=2)[:, :, 0] + (x**2).sum(axis=2)


def parts_of(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch, each with its vectors cut into parts."""
    parts, _, width = books.shape
    for low in range(0, batch.num_rows, ROWS):
        rows = batch.slice(low, ROWS)
        yield rows, rows["v"].flatten().to_numpy().reshape(-1, parts, width).transpose(1, 0, 2)


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every entry replaced by the mean, rounded down, of the parts nearest to it.

    Tasks send sums per component, so at most one row per task and component of
    the codebooks is shuffled and one per component returns.
    """
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.size, np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, x in parts_of(batch, books):
                entry = nearest_entries(x, books)[0] + entries * np.arange(parts)[:, None]
                counts += np.bincount(entry.ravel(), minlength=len(counts))
                place = entry[:, :, None] * width + np.arange(width)
                sums += np.bincount(place.ravel(), x.ravel(), len(sums)).astype(np.int64)  # exact: ROWS * MOST < 2**53
        used = np.flatnonzero(np.repeat(counts, width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used]), pa.array(counts[used // width])], ["place", "sum", "n"])

    found = vectors.select("v").mapInArrow(add, "place long, sum long, n long").groupBy("place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    books = books.copy()
    for place, total, n in found.collect():
        books.flat[place] = total // n
    return books


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, v: array of integers, other columns), and the codebooks.

    The first table has the columns of ``vectors`` but v, then codes (array of
    entry numbers, one per part) and error (squared distance to the entries,
    summed over parts).  The codebooks (part, entry, component) start as the
    parts of the vectors with the smallest ids, repeated ids ordered by their
    vectors, and are refined ``rounds`` times; an entry that nothing is nearest
    to stays.  A vector takes no part if its id, it or a component is null, if a
    component exceeds ``MOST``, if its length is no multiple of ``parts`` up to
    ``LONGEST``, or if it is not that of the first such vector by id.
    """
    usable = f"""vec_id is not null and size(v) between 1 and {LONGEST} and size(v) % {parts} = 0
                 and not exists(v, x -> x is null or x not between {-MOST} and {MOST})"""
    known = stored(vectors.withColumn("v", F.col("v").cast("array<long>")).filter(usable), "vectors")
    first = [r.v for r in known.orderBy("vec_id", "v").select("v").limit(entries).collect()]
    size = len(first[0]) if first else parts
    known = known.filter(F.size("v") == size)
    if any(len(v) != size for v in first):
        first = [r.v for r in known.orderBy("vec_id", "v").select("v").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = improved(known, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in parts_of(batch, books):
                codes, distance = nearest_entries(x, books)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1) * parts, pa.int32()), pa.array(codes.T.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows["_others"], lists, pa.array(distance.sum(axis=0))], ["_others", "codes", "error"])

    others = [c for c in vectors.columns if c not in ("v", "codes", "error")]
    packed = known.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others"), "v")
    coded = packed.mapInArrow(encode, f"_others {packed.schema['_others'].dataType.simpleString()}, codes array<int>, error long")
    return coded.select(*(F.col("_others")[c].alias(c) for c in others), "codes", "error"), books
