"""Groups of documents whose word shingles have a high Jaccard similarity.

The join is exact.  Shingles are ordered from rare to common by their count
over the whole corpus.  Two similar documents share a shingle in the short prefix
that their size and the threshold leave, so documents are first gathered by
shared prefix shingles; most share none and are done.  Within a gathering, a
document whose prefix meets many others gets a longer one and must then share
as many more shingles with a candidate before the two sets are compared.
Gatherings are cut into blocks of bounded size, and each pair of blocks is one
task that returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.components import connected_components
from cinemetric.llm.store import stored

PART = 1 << 25  # bytes of text whose shingles are counted together
LEAST_BITS = 8  # at least 256 parts, so that small tables keep all cores busy
BLOCK = 200_000  # shingles
LEVELS = (1, 2, 4, 8)
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[1]
    return (x ^ (x >> np.uint64(29))) * MIX[2]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + hashes[i : i + len(runs)] + MIX[0])
    return np.unique(runs)


def least_overlap(n, percent: int):
    """Shingles that a set of ``n`` must share with any set that is similar enough."""
    return -(-n * percent // 100)


def runs(slots, parts, first: np.ndarray, tokens: np.ndarray, often: np.ndarray) -> pa.Table:
    """One row for each run of tokens and their counts, which begin at ``first``; both are stored in 32 bits."""
    edges = pa.py_buffer((np.append(first, len(tokens)) * 4).astype(np.int32))
    binary = lambda x: pa.Array.from_buffers(pa.binary(), len(first), [None, edges, pa.py_buffer(x.astype(np.uint32))])
    keys = [pa.array(np.broadcast_to(k, len(first)).astype(np.int32)) for k in (slots, parts)]
    return pa.table([*keys, binary(tokens), binary(often)], ["slot", "part", "tokens", "often"])


def numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, list[int]]:
    """The 32-bit numbers of all rows, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32), [len(r) // 4 for r in rows]


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n, h1, h2, shingles (binary) and prefix (array of long).

    The last two are null where nobody else has any shingle of the prefix.
    Documents are dealt into parts and hashes into as many slots, and their
    number grows with the corpus.  Every part sends its shingles to the slots
    with partial counts, and gets back the sums of those found more than once.
    Within a slot 32 bits tell shingles apart; a rare mix-up changes the order
    of shingles for all documents alike, and no result.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (text_bytes // PART).bit_length())
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << bits)).cast("int")
    dealt = docs.select("doc_id", "text", part.alias("part"))
    short = lambda found: found >> np.uint64(32 - bits)  # the slot and 32 bits more, in the order of the hashes

    def count(texts: pa.Table) -> pa.Table:
        found = [shingles(text, size) for text in texts["text"].to_pylist()]
        tokens, often = np.unique(short(np.concatenate(found)), return_counts=True)
        slots, first = np.unique(tokens >> np.uint64(32), return_index=True)
        return runs(slots, texts["part"][0].as_py(), first, tokens, often)

    def add(found: pa.Table) -> pa.Table:
        (tokens, sizes), (often, _) = numbers(found["tokens"]), numbers(found["often"])
        _, kind = np.unique(tokens, return_inverse=True)
        sums = np.bincount(kind, often)[kind]
        shared = sums > 1
        rows, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[shared], return_index=True)
        return runs(found["slot"][0].as_py(), found["part"].to_numpy()[rows], first, tokens[shared], np.minimum(sums[shared], (1 << 32) - 1))

    def choose(texts: pa.Table, shared: pa.Table) -> pa.Table:
        shared = shared.sort_by("slot")
        (tokens, sizes), (often, _) = numbers(shared["tokens"]), numbers(shared["often"])
        known = np.repeat(shared["slot"].to_numpy().astype(np.uint64) << np.uint64(32), sizes) | tokens
        known, often = np.append(known, np.uint64((1 << 64) - 1)), np.append(often, np.uint32(1))  # every search ends at an entry
        rows = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), strict=True):
            found = shingles(text, size)
            a, b = (int(x.sum().astype(np.int64)) for x in (found, mixed(found)))
            at = np.searchsorted(known, short(found))
            count = np.where(known[at] == short(found), often[at], 1)
            length = len(found) - least_overlap(len(found), percent) + 1
            own = (None, None)
            if doc_id is not None and len(found) and np.count_nonzero(count < 2) < length:
                first = np.argsort(count, kind="stable")[:length]  # the sets are sorted, so ties go by hash
                own = found.tobytes(), found[first][count[first] > 1].view(np.int64)
            rows.append((doc_id, len(found), a, b, *own))
        types = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n", "h1", "h2", "shingles", "prefix"])

    counted = "slot int, part int, tokens binary, often binary"
    sums = dealt.groupBy("part").applyInArrow(count, counted).groupBy("slot").applyInArrow(add, counted)
    # Both groupings by part shuffle the texts alike, so Spark shuffles them once.
    return dealt.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(choose, "doc_id long, n long, h1 long, h2 long, shingles binary, prefix array<long>")


def forest(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (index, index of the root) that connect all similar sets; where there are two sides, only across them."""
    sizes = np.array([len(s) for s in sets])
    values, ids, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(values))
    ends = np.cumsum(sizes)
    by_rank = [np.sort(rank[ids[e - n : e]]) for e, n in zip(ends, sizes, strict=True)]
    frequency = np.sort(often)
    # The longer of two prefixes costs more look-ups, but a candidate must share more of it.
    level, reach = np.empty(len(sets), np.int64), np.empty(len(sets), np.int64)
    for i, (tokens, n) in enumerate(zip(by_rank, sizes, strict=True)):
        base = n - least_overlap(int(n), percent)
        met = np.cumsum(frequency[tokens[: base + LEVELS[-1]]] - 1)
        level[i] = min((k for k in LEVELS if base + k <= n), key=lambda k: met[base + k - 1] * (1 + 50 / k))
        reach[i] = base + level[i]
    owner = np.repeat(np.arange(len(sets)), reach)
    indexed = np.concatenate([t[:r] for t, r in zip(by_rank, reach, strict=True)])
    order = np.argsort(indexed, kind="stable")
    owner = owner[order]
    starts = np.searchsorted(indexed[order], np.arange(len(values) + 1))
    both = side.any()
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], stack = False, [root]
        while stack:
            x = stack.pop()
            met = np.concatenate([owner[starts[t] : starts[t + 1]] for t in by_rank[x][: reach[x]].tolist()])
            met = met[waiting[met] & (side[met] != side[x])] if both else met[waiting[met]]
            shared = np.bincount(met, minlength=1)
            candidates = np.flatnonzero(shared)
            candidates = candidates[shared[candidates] >= np.minimum(level[x], level[candidates])]
            small, large = np.minimum(sizes[candidates], sizes[x]), np.maximum(sizes[candidates], sizes[x])
            for y in candidates[small >= least_overlap(large, percent)].tolist():
                common = len(np.intersect1d(by_rank[x], by_rank[y], assume_unique=True))
                if 100 * common >= percent * (sizes[x] + sizes[y] - common):
                    waiting[y] = False
                    stack.append(y)
                    links.append((y, root))
    return links


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents link when their sets of ``size``-word shingles share at least
    ``percent`` percent of their union.  ``component_id`` is the smallest doc_id
    reachable by links.  Texts without words, null ones included, link with
    nothing, and rows without a doc_id have no group.  Of rows that repeat a
    doc_id with other texts, one stands for all.
    """
    found = stored(prefixes(docs, size, percent), "prefixes")
    all_ = found.select("doc_id", "n", "h1", "h2")
    same = stored(all_.filter("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"), "equal-sets")
    stands_for = stored(all_.join(same, ["n", "h1", "h2"]).select("doc_id", "first").filter("doc_id > first").groupBy("doc_id").agg(F.min("first").alias("first")), "copies")

    kept = found.filter("prefix is not null").join(stands_for.select("doc_id"), "doc_id", "left_anti")
    tokens = kept.select("doc_id", F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("last > hub").select("token", "hub")
    gathered = connected_components(tokens.join(stored(hubs, "hubs"), "token").select("doc_id", "hub"))

    members = kept.join(gathered, F.col("doc_id") == F.col("id")).select("doc_id", "component", "shingles")
    blocks = gathered.join(all_.select("doc_id", "n"), F.col("id") == F.col("doc_id")).groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = placed.select("doc_id", "component", "shingles", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        side = (tile["own"] == tile["b"]).to_numpy() & (tile["a"] != tile["b"]).to_numpy()
        if len(tile) < 2 or (tile["a"].iloc[0] != tile["b"].iloc[0] and side.all() | ~side.any()):
            return pd.DataFrame({"doc_id": [], "root": []})
        links = forest([np.frombuffer(s, np.uint64) for s in tile["shingles"]], side, percent)
        ids = tile["doc_id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["doc_id", "root"])

    links = tiles.groupBy("component", "a", "b").applyInPandas(link, "doc_id long, root long")
    groups = connected_components(links).select(F.col("id").alias("first"), "component")
    first = F.coalesce("first", "doc_id")
    return (
        all_.join(stands_for, "doc_id", "left").withColumn("first", first).join(groups, "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    )
