"""Best-fit packing of token sequences.

``token_pieces`` turns documents into pieces that fit a sequence, ``pack``
gives each piece its sequence and offset.

Packing is best-fit decreasing in bulk.  Sorted by length, documents form runs
of equal length, and gaps form runs of equal room; there are at most
``capacity`` of the former.  A sweep from the longest to the shortest run looks
up the successor of each length among the gaps (the smallest gap that still
holds it), gives contested gaps to documents by rank, updates the gaps that
were used, and repeats until the run is placed.  Ranks within a length are
computed in parallel lanes, so no task ever holds all documents of one length,
and documents reach their places by a join on length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.store import stored
from cinemetric.llm.tokens import byte_tokenizer

LANES = 256
PLACES = "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start (ids before the piece), length and
    ids (binary, little-endian unsigned 32-bit).  Only documents longer than
    ``capacity`` are cut; all their pieces but the first are full.  A null or
    empty text is one piece that holds ``end_id`` alone.  Repeated rows give
    repeated pieces.  Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer).encode
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, rows = batch.slice(low, 500), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encode(text or "") + end
                    n = len(ids) // 4
                    first = (n - 1) % capacity + 1
                    starts = [0, *range(first, n, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(runs: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Places for ``runs`` (length -> number of documents), in the columns of ``PLACES``.

    A run of gaps is used at most once per length that fits it, and each length
    adds at most three runs, so the result has far fewer than 140,000 rows at a
    capacity of 1024, whatever the number of documents.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: (first sequence, sequences)
    places, opened = [], 0
    for length in sorted(runs, reverse=True):
        left, rank = runs[length], 0
        while left:
            room = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if room is None:
                room, more = capacity, -(-left // (capacity // length))
                gaps[room].append((opened, more))
                opened += more
            sequence, count = gaps[room].pop()
            per = min(left, room // length)
            used = min(count, left // per)
            places.append((length, rank, rank + used * per - 1, per, sequence, capacity - room))
            if room > per * length:
                gaps[room - per * length].append((sequence, used))
            if count > used:
                gaps[room].append((sequence + used, count - used))
            left, rank = left - used * per, rank + used * per
    return places


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with doc_id, piece and a length of 1 to ``capacity``.

    Pieces of one sequence lie side by side from offset 0 and never exceed
    ``capacity``.  Equal rows are packed as often as they occur; an empty table
    stays empty.  Other columns are kept.
    """
    columns = pieces.columns
    laned = stored(pieces.withColumn("_lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LANES)).cast("int")), "pieces")
    lanes = laned.groupBy("length", "_lane").agg(F.count("*").alias("_n"))
    before = lanes.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_lane")) - F.col("_n"))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = {int(n): int(k) for batch in batches for n, k in zip(batch["length"], batch["n"], strict=True)}
        yield pd.DataFrame(best_fit(runs, capacity), columns=[c.split()[0] for c in PLACES.split(", ")])

    places = lanes.groupBy("length").agg(F.sum("_n").alias("n")).coalesce(1).mapInPandas(sweep, PLACES)
    within = Window.partitionBy("length", "_lane").orderBy(*[c for c in columns if c != "length"])
    ranked = (
        laned.withColumn("_row", F.row_number().over(within) - 1)
        .join(before.select("length", "_lane", "_before"), ["length", "_lane"])
        .withColumn("_rank", F.col("_row") + F.col("_before"))
        .alias("d")
    )
    p = F.broadcast(places.alias("p"))  # bounded by the capacity, see best_fit
    at = F.col("_rank") - F.col("p.first_rank")
    return ranked.join(
        p, (F.col("d.length") == F.col("p.length")) & F.col("_rank").between(F.col("p.first_rank"), F.col("p.last_rank"))
    ).select(
        *[F.col(f"d.`{c}`") for c in columns],
        (F.col("p.first_sequence") + F.floor(at / F.col("p.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("p.first_offset") + at % F.col("p.per_sequence") * F.col("d.length")).cast("long").alias("offset"),
    )
