"""Typed readers and writers for the catchment tables.

Each table is read with a declared schema, so station IDs stay strings
(``004517A`` keeps its leading zeros) and a column missing from the files is
an error instead of a silent column of nulls.  Only the columns a job selects
reach the Parquet scan (column pruning), and filters on ``date`` are pushed
down to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.sources.snapshots import newest_snapshot

S, D, DT, TS = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(fields: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLOW_SCHEMA = _schema(
    [("station_id", S), ("date", DT), ("streamflow", D), ("loaded_at", TS)]
)
RAIN_SCHEMA = _schema([("station_id", S), ("date", DT), ("precipitation", D)])
TMAX_SCHEMA = _schema([("station_id", S), ("date", DT), ("tmax", D)])

SITE_SCHEMA = _schema(
    [("station_id", S), ("station_name", S), ("state_outlet", S), ("drainage_division", S)]
    + [
        (c, D)
        for c in [
            "lat_outlet",
            "long_outlet",
            "catchment_area",
            "elev_mean",
            "slope_mean",
            "forest_fac",
            "distupdamw",
            "impound_fac",
            "settlement_fac",
            "p_mean",
            "pet_mean",
            "runoff_ratio",
            "sig_mag_Q_mean",
            "sig_mag_BFI",
        ]
    ]
)

INDICES_SCHEMA = _schema(
    [("ID", S)]
    + [
        (c, D)
        for c in [
            "aridity",
            "p_mean",
            "pet_mean",
            "p_seasonality",
            "frac_snow",
            "high_prec_freq",
            "low_prec_dur",
        ]
    ]
)

SOIL_SCHEMA = _schema(
    [("station_id", S), ("geol_prim", S)]
    + [
        (c, D)
        for c in [
            "unconsoldted",
            "igneous",
            "silicsed",
            "carbnatesed",
            "othersed",
            "metamorph",
            "sedvolc",
            "oldrock",
            "claya",
            "sanda",
            "ksat",
            "solum_thickness",
        ]
    ]
)

SCHEMAS = {
    "flow_daily": FLOW_SCHEMA,
    "rain_daily": RAIN_SCHEMA,
    "tmax_daily": TMAX_SCHEMA,
    "gauge_sites": SITE_SCHEMA,
    "climate_indices": INDICES_SCHEMA,
    "soil_geology": SOIL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(columns: Iterable[str], required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column that is absent."""
    have = set(columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what}: required column(s) missing: {', '.join(missing)}")


def read_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read Parquet with a declared schema, failing on absent required columns.

    ``required`` defaults to every column of the schema.  The file footer is
    consulted for the check (no data is read); the scan then uses the declared
    schema so types never depend on inference.  Of a table written as
    snapshots the newest is read, with its partition columns.
    """
    path = newest_snapshot(spark, path)
    required = [f.name for f in schema] if required is None else list(required)
    present = spark.read.parquet(path).columns
    require_columns(present, required, path)
    keep = T.StructType([f for f in schema if f.name in present])
    return spark.read.schema(keep).parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Iterable[str] | None = None,
    stations: Iterable[str] | None = None,
) -> DataFrame:
    """Read one of the six catchment tables from ``data_dir`` with its schema.

    ``stations`` keeps those station IDs only, as a condition of the scan.
    """
    table = read_typed(spark, table_path(data_dir, name), SCHEMAS[name], required)
    return table if stations is None else table.filter(F.col("station_id").isin(list(stations)))


def scan_csv(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    id_columns: Iterable[str] = ("station_id", "ID"),
) -> DataFrame:
    """Read a headed CSV with inferred column types, failing on absent columns.

    Types are inferred once from the file, then the file is read again with
    that schema except that ID columns are forced to strings, so ``004517A``
    or ``000133`` never turns into a number.
    """
    inferred = spark.read.option("header", True).option("inferSchema", True).csv(path).schema
    require_columns([f.name for f in inferred], required, path)
    ids = set(id_columns)
    schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in ids else f.dataType, True) for f in inferred]
    )
    return spark.read.option("header", True).schema(schema).csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: Iterable[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read a headed CSV, casting columns **by name** to the declared types.

    A CSV schema binds by position, so the file is read as strings and each
    known column is cast by its header name; unknown columns are dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    required = [f.name for f in schema] if required is None else list(required)
    require_columns(raw.columns, required, path)
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema if f.name in raw.columns]
    out = raw.select(*cols)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    fmt: str = "parquet",
) -> None:
    """Write a result table; ``partition_by`` gives a Hive-style layout.

    By default an existing ``path`` is an error: jobs write each run to a
    fresh folder and never replace what is already there.
    """
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON records, one object per line, null fields included.

    An existing ``path`` is an error, as for ``write_table``.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
