"""Text and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.session import run_dir, shared_dir

NON_ASCII_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` also folds letters such as ``É``, so it only serves texts whose
    characters are all single bytes; the others are translated letter by letter.
    """
    single_bytes = F.octet_length(text) == F.char_length(text)
    return F.when(single_bytes, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_array(text: Column) -> Column:
    """Lower-cased runs of digits, ASCII letters and non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NON_ASCII_WORD), "")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the shared folder.

    For large tables that are read more than once: columns are compressed and
    each reader takes only those it needs.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def rows_without(df: DataFrame, ids: DataFrame, key: str | list[str], limit: int = 500_000) -> DataFrame:
    """``df`` without the rows whose ``key`` (one column or several) is in ``ids``, which is broadcast up to ``limit`` rows."""
    ids = cut_lineage(ids.select(key))
    return df.join(hint_if_small(ids, ids.count(), limit), key, "left_anti").select(df.columns)


def hint_if_small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def broadcast_value(spark: SparkSession, value: object):
    """A read-only copy of a model of bounded size on every executor."""
    return spark.sparkContext.broadcast(value)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4_000_000
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches into slices whose texts hold about ``max_bytes``, at least one row each."""
    for batch in batches:
        start = 0
        sizes = [n or 0 for n in pc.binary_length(batch.column(column)).to_pylist()]
        while start < batch.num_rows:
            stop, held = start + 1, sizes[start]
            while stop < batch.num_rows and held + sizes[stop] <= max_bytes:
                held += sizes[stop]
                stop += 1
            part = batch.slice(start, stop - start)
            yield part, part.column(column).to_pylist()
            start = stop
