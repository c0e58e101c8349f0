"""SimHash near-duplicates, found with BK-trees over shards of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.components import connected_components
from hydrolake.llm.text import cut_lineage, text_slices
from hydrolake.session import ship_package

BITS = 64


def simhash(text: str | None, width: int) -> int:
    """Fingerprint of a text: the majority of each bit over the hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - width, 0)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: last + 1].tolist(), ends[-(last + 1) :].tolist())
    hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` (as a signed long) of every whole text.

    A-Z are lower-cased, words are split at ASCII white space, and texts
    shorter than ``width`` words are one shingle.  Without words the
    fingerprint is zero.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            marks = np.array([simhash(t, width) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(marks)], ["id", "fingerprint"])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, fingerprint long")


def shard_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` bits agree under at least one.

    The bits are cut into ``radius + 2`` blocks.  Differing bits spoil at most
    ``radius`` of them, so two blocks agree, and each mask covers two.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


class Forest:
    """BK-trees over distinct fingerprints, one per shard, grown and searched level by level.

    A node's children are keyed by their Hamming distance to it, so the
    children worth visiting for a query at distance ``d`` are those keyed
    ``d - radius`` to ``d + radius``.
    """

    def __init__(self, marks: np.ndarray, shard: np.ndarray) -> None:
        self.marks = marks
        _, first, member = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[member]
        at = self.root.copy()
        waiting = np.flatnonzero(at != np.arange(len(marks)))
        keys, children = [], []
        while len(waiting):
            distance = np.bitwise_count(marks[waiting] ^ marks[at[waiting]]).astype(np.int64)
            key, first, member = np.unique(at[waiting] * (BITS + 1) + distance, return_index=True, return_inverse=True)
            child = waiting[first]
            keys.append(key)
            children.append(child)
            at[waiting] = child[member]
            waiting = waiting[at[waiting] != waiting]
        keys, children = np.concatenate([*keys, []]).astype(np.int64), np.concatenate([*children, []]).astype(np.int64)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def matches(self, probes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of probe and tree node within ``radius`` bits, one level of the trees at a time."""
        node = self.root[probes]
        while len(probes):
            distance = np.bitwise_count(self.marks[probes] ^ self.marks[node]).astype(np.int64)
            near = (distance <= radius) & (probes != node)
            yield probes[near], node[near]
            base = node * (BITS + 1)
            low = np.searchsorted(self.keys, base + np.maximum(distance - radius, 1))
            count = np.searchsorted(self.keys, base + np.minimum(distance + radius, BITS), side="right") - low
            ends = np.cumsum(count)
            step = np.arange(ends[-1]) - np.repeat(ends - count, count)
            node = self.children[np.repeat(low, count) + step]
            probes = np.repeat(probes, count)

    def groups(self, radius: int, pairs: int = 4_000_000) -> np.ndarray:
        """For each fingerprint, the first one it is linked to, directly or through others.

        Probes go in blocks that meet at most about ``pairs`` nodes at a time.
        """
        group = np.arange(len(self.marks))
        block = max(1, pairs // int(np.bincount(self.root).max()))
        for start in range(0, len(self.marks), block):
            for a, b in self.matches(np.arange(start, min(start + block, len(self.marks))), radius):
                while True:
                    x, y = group[a], group[b]
                    apart = x != y
                    if not apart.any():
                        break
                    a, b = a[apart], b[apart]
                    np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
                    while (group != group[group]).any():
                        group = group[group]
        return group


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """Enough links (``a``, ``b``) between distinct fingerprints to connect all within ``radius`` bits.

    ``marks`` has ``fingerprint`` and ``node``.  Each fingerprint goes to one
    shard per mask; a task builds the trees of its shards and searches them.
    Only links that join a shard's groups are returned, so their number grows
    with the fingerprints and not with the pairs.
    """
    ship_package(marks.sparkSession)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(radius)]
    shards = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for n, m in enumerate(masks)])
    dealt = marks.select("fingerprint", "node", F.inline(shards))
    dealt = dealt.repartition("mask", "part").sortWithinPartitions("mask", "part")

    def link(held: pa.Table) -> pa.RecordBatch:
        mask, part, mark, node = (held.column(c).to_numpy() for c in ("mask", "part", "fingerprint", "node"))
        new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])))
        shard = np.cumsum(new)
        peers = np.bincount(shard)[shard] > 1
        mark, node, shard = mark[peers].view(np.uint64), node[peers], shard[peers]
        group = Forest(mark, shard).groups(radius) if len(mark) else np.zeros(0, dtype=np.int64)
        joined = group != np.arange(len(group))
        return pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[group[joined]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if held and sum(b.num_rows for b in held) >= 200_000:
                # Shards arrive whole and in order: all but the last one seen are complete.
                table = pa.Table.from_batches(held)
                mask, part = table.column("mask").to_numpy(), table.column("part").to_numpy()
                closed = np.flatnonzero((mask != mask[-1]) | (part != part[-1]))
                if len(closed):
                    yield link(table.slice(0, int(closed[-1]) + 1))
                    held = table.slice(int(closed[-1]) + 1).to_batches()
            held.append(batch)
        if held:
            yield link(pa.Table.from_batches(held))

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, radius: int = 4
) -> DataFrame:
    """Documents grouped by fingerprints that differ in at most ``radius`` bits.

    Returns one row per input row: ``id_col`` (a long), ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest id reachable over links,
    which is the row's own when nothing is near.  Null and empty texts share
    the fingerprint zero.

    Equal fingerprints are merged before the search, so copies cost nothing
    there, and the number of links stays in proportion to the fingerprints.
    """
    marks = cut_lineage(fingerprints(docs, id_col, text_col, width))
    distinct = cut_lineage(marks.groupBy("fingerprint").agg(F.min("id").alias("node")))
    components = connected_components(near_links(distinct, radius), "a", "b")
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marks.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
