"""Exact deduplication: a 128-bit content hash, with bytes compared inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.text import cut_lineage


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Group identical texts and name the row of each group that stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest or
    largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.  A null text counts as empty.  Repeated rows count
    towards ``group_size``; an empty table gives an empty result; columns
    other than the two named are ignored.

    Equal texts are merged inside each input partition before anything is
    shuffled, so a text that fills a third of the table costs one row per
    task.  Grouping by hash *and* text compares bytes, hence two texts that
    share a hash stay apart: their rows alone are matched by text again.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_hash", hash_text(F.col("_text")))
    groups = rows.groupBy("_hash", "_text").agg(pick("_id").alias("keep_id"), F.count("*").alias("group_size"))
    by_hash = cut_lineage(
        groups.groupBy("_hash").agg(
            F.count("*").alias("_texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        )
    )
    digests = rows.select("_id", "_hash", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
    alone = digests.join(by_hash.where("_texts = 1").drop("_texts"), "_hash")
    result = [alone.select("_id", "keep_id", "group_size", "text_sha256")]
    collided = by_hash.where("_texts > 1").select("_hash")
    if not collided.isEmpty():
        shared = rows.join(collided, "_hash", "left_semi")
        exact = shared.groupBy("_text").agg(pick("_id").alias("keep_id"), F.count("*").alias("group_size"))
        result.append(
            shared.join(exact, "_text").select(
                "_id", "keep_id", "group_size", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")
            )
        )
    out = result[0] if len(result) == 1 else result[0].unionByName(result[1])
    return out.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
