"""Tables written as committed folders, of which readers take the newest.

Writing a table again adds a folder beside the earlier ones and touches none
of them.  A folder counts once Spark has committed it with ``_SUCCESS``, so a
job that stopped while writing leaves nothing that a reader would see.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def committed_folders(spark: SparkSession, table: str, kind: str) -> list[tuple[int, str, str]]:
    """Committed folders ``<kind>=<seq>-<rest>`` of a table: ``(seq, rest, folder)`` in order."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.globStatus(root.suffix(f"/{kind}=*")) or []:
        path = status.getPath()
        if fs.exists(path.suffix("/_SUCCESS")):
            seq, rest = path.getName()[len(kind) + 1 :].split("-", 1)
            out.append((int(seq), rest, path.toString()))
    return sorted(out)


def write_snapshot(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Write the complete new content of ``table`` as its next folder."""
    earlier = committed_folders(df.sparkSession, table, "snapshot")
    seq = earlier[-1][0] + 1 if earlier else 0
    folder = f"{table.rstrip('/')}/snapshot={seq:09d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)


def newest_snapshot(spark: SparkSession, table: str) -> str:
    """The newest committed folder of ``table``, or ``table`` itself where it has none."""
    snapshots = committed_folders(spark, table, "snapshot")
    return snapshots[-1][2] if snapshots else table
