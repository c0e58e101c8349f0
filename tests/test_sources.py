"""CSV and JSON round trips through the readers and writers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from hydrolake.sources import build_date, read_csv_typed, scan_csv, wide_to_long, write_records
from hydrolake.sources.tables import INDICES_SCHEMA


def test_wide_csv_round_trips_to_long(spark, tmp_path):
    rows = [(2020, 1, 1, 1.5, -99.99), (2020, 1, 2, 0.0, 3.25), (2020, 1, 3, None, -1.0)]
    wide = spark.createDataFrame(rows, "year int, month int, day int, `004517A` double, `912101A` double")
    path = str(tmp_path / "wide")
    wide.coalesce(1).write.option("header", True).csv(path)
    back = scan_csv(spark, path, required=["year", "month", "day"])
    assert dict(back.dtypes)["004517A"] == "double"
    long = wide_to_long(back, "streamflow").orderBy("station_id", "date").collect()
    assert [(r["station_id"], r["date"].day, r["streamflow"]) for r in long] == [
        ("004517A", 1, 1.5),
        ("004517A", 2, 0.0),
        ("912101A", 2, 3.25),
        ("912101A", 3, -1.0),
    ]


def test_stations_are_unpivoted_without_a_projection_each(spark, capsys):
    stations = [f"{i:06d}A" for i in range(300)]
    cells = [F.lit(float(i)).alias(s) for i, s in enumerate(stations)]
    wide = spark.range(1, 3).select(F.lit(2020).alias("year"), F.lit(1).alias("month"), F.col("id").alias("day"), *cells)
    long = wide_to_long(wide, "streamflow")
    assert sorted((r[0], r[1].day, r[2]) for r in long.collect()) == [
        (s, day, float(i)) for i, s in enumerate(stations) for day in (1, 2)
    ]
    long.explain()
    assert "Expand" not in capsys.readouterr().out


def test_scan_csv_keeps_ids_as_strings_and_checks_columns(spark, tmp_path):
    path = str(tmp_path / "sites")
    spark.createDataFrame([("000133", 1.0)], "station_id string, area double").write.option("header", True).csv(path)
    df = scan_csv(spark, path, required=["station_id"])
    assert df.first()["station_id"] == "000133"
    with pytest.raises(ValueError):
        scan_csv(spark, path, required=["station_id", "missing_column"])


def test_typed_csv_casts_by_name_and_renames(spark, tmp_path):
    path = str(tmp_path / "indices")
    # Columns deliberately out of schema order.
    spark.createDataFrame([("0.8", "004517A")], "aridity string, ID string").write.option("header", True).csv(path)
    df = read_csv_typed(spark, path, INDICES_SCHEMA, required=["ID", "aridity"], rename={"ID": "station_id"})
    r = df.first()
    assert (r["station_id"], r["aridity"]) == ("004517A", 0.8)


def test_build_date_rejects_impossible_dates(spark):
    ok = spark.createDataFrame([(2020, 2, 29)], "year int, month int, day int")
    assert build_date(ok).first()["date"] == dt.date(2020, 2, 29)
    bad = spark.createDataFrame([(2019, 2, 29)], "year int, month int, day int")
    with pytest.raises(Exception):
        build_date(bad).collect()


def test_json_records_round_trip(spark, tmp_path):
    # A made-up site for the test.
    df = spark.createDataFrame([(1, "004517A", "Kurrawong Creek at Talbo", None)],
                               "seq int, station_id string, station_name string, state_outlet string")
    path = str(tmp_path / "records")
    write_records(df, path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert lines == [
        {"seq": 1, "station_id": "004517A", "station_name": "Kurrawong Creek at Talbo", "state_outlet": None}
    ]
    back = spark.read.schema(df.schema).json(path)
    assert back.select(F.col("station_id")).first()[0] == "004517A"


@pytest.mark.parametrize(
    "table, column, job",
    [
        ("gauge_sites", "station_name", "ingest_site_attributes"),
        ("gauge_sites", "catchment_area", "outlet_points"),
        ("soil_geology", "ksat", "ksat_geology_box"),
        ("soil_geology", "geol_prim", "clay_sand_points"),
        ("soil_geology", "oldrock", "lithology_pca_scores"),
        ("soil_geology", "solum_thickness", "ingest_soil_geology"),
        ("climate_indices", "aridity", "ingest_climate_indices"),
        ("tmax_daily", "tmax", "ingest_tmax_series"),
    ],
)
def test_jobs_fail_when_a_required_column_is_absent(spark, small_dir, tmp_path, table, column, job):
    from hydrolake.plans import ingest, sites, soil

    jobs = {
        "ingest_site_attributes": sites.ingest_site_attributes,
        "outlet_points": sites.outlet_points,
        "ksat_geology_box": soil.ksat_geology_box,
        "clay_sand_points": soil.clay_sand_points,
        "lithology_pca_scores": soil.lithology_pca_scores,
        "ingest_soil_geology": ingest.ingest_soil_geology,
        "ingest_climate_indices": ingest.ingest_climate_indices,
        "ingest_tmax_series": ingest.ingest_tmax_series,
    }
    folder = tmp_path / "tables"
    spark.read.parquet(f"{small_dir}/{table}.parquet").drop(column).write.parquet(str(folder / f"{table}.parquet"))
    with pytest.raises(ValueError, match=column):
        jobs[job](spark, str(folder))
