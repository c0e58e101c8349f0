"""Repeated passages, found with content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.text import store_table, text_slices
from hydrolake.session import ship_package

# A fixed random number for each byte value.
GEAR = np.random.default_rng(20_011).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hash(data: bytes) -> np.ndarray:
    """Rolling hash after each byte: the sum of the last 16 bytes' gear numbers, each shifted by its age.

    The window doubles in every step, from 1 to 16 bytes.
    """
    rolled = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for width in (1, 2, 4, 8):
        older = rolled[:-width] << np.uint32(width)
        rolled = rolled.copy()
        rolled[width:] += older
    return rolled


def chunk_ends(data: bytes, least: int, mean: int, most: int) -> list[int]:
    """Where the chunks of a text end.

    A chunk ends where the rolling hash is small, so the same passage is cut
    at the same places wherever it stands.  ``mean`` is the expected distance
    beyond ``least``; a stretch without such a place is cut at ``most``.
    """
    ends, last = [], 0
    for end in (np.flatnonzero(gear_hash(data) < (1 << 32) // mean) + 1).tolist():
        while end - last > most:
            last += most
            ends.append(last)
        if end - last >= least:
            last = end
            ends.append(end)
    while len(data) - last > most:
        last += most
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def chunk_pairs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 8, mean: int = 20, most: int = 512
) -> DataFrame:
    """Every two neighbouring chunks of every whole text, with the digest of their bytes.

    Columns: ``id``, ``start``, ``stop`` (UTF-8 bytes), ``digest`` (64 bits)
    and ``again``: the same text has that digest before.  Short chunks fall into step soon after a shared passage begins;
    taken in pairs they are long enough not to repeat by chance.
    """
    ship_package(docs.sparkSession)
    slim = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows, starts, stops, digests, again = [], [], [], [], []
            for row, text in enumerate(texts):
                data = text.encode()
                ends = chunk_ends(data, least, mean, most)
                begins = [0, *ends[:-1]][: max(len(ends) - 1, 1)]
                ends = ends[1:] or ends
                rows += [row] * len(ends)
                starts += begins
                stops += ends
                marks = [blake2b(data[a:b], digest_size=8).digest() for a, b in zip(begins, ends)]
                digests += marks
                first: dict[bytes, int] = {}
                again += [first.setdefault(mark, n) != n for n, mark in enumerate(marks)]
            ids = part.column("id").take(pa.array(rows, pa.int64()))
            numbers = pa.array(np.frombuffer(b"".join(digests), dtype="<i8"))
            columns = [ids, pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), numbers, pa.array(again, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "stop", "digest", "again"])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, start int, stop int, digest long, again boolean")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 56
) -> DataFrame:
    """Passages that stand more than once in the corpus, within a text or across texts.

    Overlapping repeated chunk pairs make a stretch; those of at least
    ``least_bytes`` bytes are returned.  A stretch is cut where text that
    stood before, in a text with a smaller id or further up in the same one,
    meets text that stands here first, so one row is one or the other:
    ``id_col``, ``start`` and ``stop`` (UTF-8 byte offsets, up to a chunk
    inside the passage's true edges), ``first_id`` (the smallest id that has
    part of it) and ``removable``: all of it stood before, so it can go.  What
    stood before must itself have ``least_bytes`` bytes to be removable;
    shorter matches stay with the text around them.  When all removable
    passages go, every chunk still stands where it came first.  Null and empty
    texts have no passages.  Ids are unique.

    Pairs are merged by digest inside each task before the shuffle.  The
    repeated digests are stored before they are joined to the pairs, so that
    adaptive execution can split the join where one passage stands in very
    many texts.
    """
    table = store_table(chunk_pairs(docs, id_col, text_col), "chunks")
    shared = table.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("times"))
    shared = store_table(shared.where("times > 1").drop("times"), "repeated_chunks")
    found = table.join(shared, "digest").select(
        "id", "start", "stop", "first_id", (F.col("again") | (F.col("first_id") != F.col("id"))).alias("removable")
    )
    in_text = Window.partitionBy("id").orderBy("start")
    turns = F.col("removable") != F.lag("removable").over(in_text)

    apart = F.coalesce(F.col("start") > F.lag("stop").over(in_text), F.lit(True))
    pairs = found.withColumns({"_apart": apart.cast("int"), "_new": (apart | turns).cast("int")})
    pairs = pairs.withColumns({"_stretch": F.sum("_apart").over(in_text), "_part": F.sum("_new").over(in_text)})
    span = [F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_id").alias("first_id")]
    parts = pairs.groupBy("id", "_stretch", "_part", "removable").agg(*span)

    # Short matches join the text around them, which may join the parts on both sides.
    enough = F.col("removable") & (F.col("stop") - F.col("start") >= least_bytes)
    parts = parts.withColumn("removable", enough).withColumn(
        "first_id", F.when(F.col("removable"), F.col("first_id")).otherwise(F.col("id"))
    )
    stretch = Window.partitionBy("id", "_stretch")
    parts = parts.withColumn("_bytes", F.max("stop").over(stretch) - F.min("start").over(stretch))
    parts = parts.where(F.col("_bytes") >= least_bytes).withColumn("_new", F.coalesce(turns, F.lit(True)).cast("int"))
    passages = parts.withColumn("_part", F.sum("_new").over(in_text)).groupBy("id", "_stretch", "_part", "removable")
    return passages.agg(*span).select(F.col("id").alias(id_col), "start", "stop", "first_id", "removable")
