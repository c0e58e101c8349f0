"""Idempotent merges of delivery batches into an append-only current table.

A table is a folder of committed versions.  Each merge writes one new version
folder, ``batch=<seq>-<batch id>-<attempt>``, with nothing but the batch's own
rows, one per key; so a merge costs what its batch holds, however large the
table and however late the rows.  A reader resolves the versions: per key the
winning row, and the sum of the row counts.  Nothing is ever deleted or
overwritten:

* A version counts only once Spark has committed it (its ``_SUCCESS``
  marker), so a job stopped mid-merge leaves an ignored partial folder and
  the restarted job simply merges again.
* A batch whose committed version exists is skipped.

``fold_current`` and ``fold_values`` write the resolved rows of all versions
so far as one ``folded=<seq>-<attempt>`` folder, from which readers then
start.  Run one of them now and then on a table that many batches go to.

One writer per table at a time is assumed.  Keep the names of superseded
batch folders: they tell which batches were merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid, masked
from hydrolake.sources.snapshots import committed_folders


def _safe(batch_id: str) -> str:
    """A folder-name form of a batch name; different names stay different."""
    return "".join(ch if ch.isascii() and ch.isalnum() else f"_{ord(ch):x}_" for ch in str(batch_id))


def content_name(deliveries: DataFrame) -> str:
    """A batch name made from the rows themselves, in any order.

    Merging the same delivery again finds it done; any other delivery has
    another name.
    """
    row = F.xxhash64(*sorted(deliveries.columns)).cast("decimal(38,0)")
    other = F.xxhash64(F.lit(1), *sorted(deliveries.columns)).cast("decimal(38,0)")
    n, a, b = deliveries.agg(F.count(F.lit(1)), F.sum(row), F.sum(other)).first()
    return f"rows {n} {a or 0} {b or 0}"


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Committed batches: ``(seq, batch id, folder)`` in commit order."""
    return [(seq, rest.split("-")[0], folder) for seq, rest, folder in committed_folders(spark, table, "batch")]


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest folded version and of every batch after it, not yet resolved."""
    folded = committed_folders(spark, table, "folded")[-1:]
    upto = folded[0][0] if folded else -1
    folders = [folder for _, _, folder in folded]
    folders += [folder for seq, _, folder in committed_versions(spark, table) if seq > upto]
    if not folders:
        raise ValueError(f"{table} holds no committed version")
    return spark.read.parquet(*folders)


def commit_version(spark: SparkSession, table: str, batch_id: str, rows: DataFrame) -> None:
    """Add a batch's rows as a new version, unless the batch has one; column ``seq`` numbers the versions."""
    versions = committed_versions(spark, table)
    if any(batch == _safe(batch_id) for _, batch, _ in versions):
        return
    seq = versions[-1][0] + 1 if versions else 0
    folder = f"{table.rstrip('/')}/batch={seq:09d}-{_safe(batch_id)}-{uuid.uuid4().hex[:12]}"
    rows.withColumn("seq", F.lit(seq)).write.mode("errorifexists").parquet(folder)


def _fold(spark: SparkSession, table: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
    versions = committed_versions(spark, table)
    if versions:
        folder = f"{table.rstrip('/')}/folded={versions[-1][0]:09d}-{uuid.uuid4().hex[:12]}"
        resolve(read_versions(spark, table)).write.mode("errorifexists").parquet(folder)


def delivery_winners(deliveries: DataFrame) -> DataFrame:
    """Per station-day: the batch's current delivery and its row count."""
    rows = deliveries.select(
        "station_id",
        "date",
        masked("streamflow").alias("streamflow"),
        "loaded_at",
        is_valid("streamflow").alias("ok"),
    )
    return _latest_deliveries(rows, F.count(F.lit(1)))


def _resolve_current(rows: DataFrame) -> DataFrame:
    return _latest_deliveries(rows, F.sum("versions"))


def _latest_deliveries(rows: DataFrame, versions: Column) -> DataFrame:
    """Per station-day the latest delivery, a valid and larger value first, and how many there were."""
    rank = F.max(F.struct("loaded_at", "ok", "streamflow")).alias("w")
    best = rows.groupBy("station_id", "date").agg(rank, versions.alias("versions"))
    return best.select("station_id", "date", "w.*", "versions")


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table: str, batch_id: str) -> None:
    """Upsert a batch of flow deliveries into the current table at ``table``."""
    commit_version(spark, table, batch_id, delivery_winners(deliveries))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table: one row per station-day with its version count."""
    current = _resolve_current(read_versions(spark, table))
    return current.select("station_id", "date", "streamflow", "loaded_at", "versions")


def fold_current(spark: SparkSession, table: str) -> None:
    """Store the current table's resolved rows, so that reading it need not resolve every batch."""
    _fold(spark, table, _resolve_current)


def _latest_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "seq")]
    return rows.groupBy(*keys).agg(F.max(F.struct("seq", *values)).alias("w")).select(*keys, "w.*")


def replace_rows(spark: SparkSession, updates: DataFrame, table: str, batch_id: str) -> None:
    """Add rows that replace all earlier ones with the same key.

    Used for results whose update rows carry complete new values (e.g. running
    totals from a streaming aggregation), so replaying a batch is harmless.
    """
    commit_version(spark, table, batch_id, updates)


def read_values(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in a table that ``replace_rows`` writes."""
    return _latest_values(read_versions(spark, table), keys).drop("seq")


def fold_values(spark: SparkSession, table: str, keys: list[str]) -> None:
    """Store the newest row of each key, so that reading need not go through every batch."""
    _fold(spark, table, lambda rows: _latest_values(rows, keys))
