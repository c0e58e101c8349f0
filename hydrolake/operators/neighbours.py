"""Exact nearest rows by Euclidean distance, without writing pairs of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.session import shared_dir, ship_package

# Rows that meet in one task: a block of candidates and a part of the searching rows.
BLOCK_ROWS = 20_000
PART_ROWS = 200


def _packed(df: DataFrame, key: str, cols: Sequence[str], size: int, name: str) -> DataFrame:
    """Rows dealt by a hash of their key into arrays of about ``size`` rows, one array per row of the result."""
    groups = max(1, -(-df.count() // size))
    row = F.struct(F.col(key).alias("key"), F.array(*cols).alias("at"))
    number = F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")
    return df.groupBy(number.alias(f"{name}_no")).agg(F.collect_list(row).alias(name))


def nearest_rows(searching: DataFrame, candidates: DataFrame, key: str, cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` candidates nearest to every searching row: ``key, rank, donor, distance``.

    Equal distances are ordered by the smaller donor; with fewer than ``k``
    candidates all are returned.  Every part of the searching rows meets every
    block of candidates, and only the block's ``k`` nearest leave the task, so
    the shuffled rows grow with the searching rows and not with the pairs.
    """
    ship_package(searching.sparkSession)
    shared_dir(searching.sparkSession)
    blocks = _packed(candidates, key, cols, BLOCK_ROWS, "block").checkpoint()
    numbers = blocks.agg(F.collect_list("block_no").alias("_all"))
    parts = _packed(searching, key, cols, PART_ROWS, "part").crossJoin(F.broadcast(numbers))
    meetings = parts.withColumn("block_no", F.explode("_all")).select("block_no", "part").join(blocks, "block_no")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, block in zip(batch["part"], batch["block"]):
                donors = np.array([r["key"] for r in block], dtype=object)
                order = np.argsort(donors, kind="stable")
                held = np.array([block[n]["at"] for n in order], dtype=float)
                asked = np.array([r["at"] for r in part], dtype=float)
                squares = np.zeros((len(asked), len(held)))
                for n in range(len(cols)):
                    squares += (asked[:, n, None] - held[None, :, n]) ** 2
                # Candidates are in key order, so a stable sort settles equal distances.
                best = np.argsort(squares, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame(
                    {
                        key: np.repeat([r["key"] for r in part], best.shape[1]),
                        "donor": donors[order][best].ravel(),
                        "distance": np.sqrt(np.take_along_axis(squares, best, axis=1)).ravel(),
                    }
                )

    found = meetings.select("part", "block").mapInPandas(search, f"{key} string, donor string, distance double")
    place = F.row_number().over(Window.partitionBy(key).orderBy("distance", "donor"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(key, "rank", "donor", "distance")
