"""Soil and geology jobs: conductivity boxes, texture scatter, lithology
shares, aridity spread, standardised features, PCA, k-means and linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.columns import LITHOLOGY, SOIL_FEATURES, feature_label, is_valid
from hydrolake.operators import cluster, learn, stats
from hydrolake.operators.neighbours import nearest_rows
from hydrolake.operators.sites import label_stations
from hydrolake.plans.sites import sites_first
from hydrolake.sources.tables import read_table


def read_soils(spark: SparkSession, data_dir: str, required: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "soil_geology", required or ["station_id"])


def ksat_geology_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazen box statistics of ksat per primary geology class.

    Columns: geol_prim STRING, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE, max DOUBLE,
        whisker_lo DOUBLE, whisker_hi DOUBLE.
    """
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", "ksat"])
    s = s.filter(F.col("geol_prim").isNotNull() & F.col("ksat").isNotNull())
    return stats.box_stats(s, ["geol_prim"], "ksat", method="hazen")


def ksat_geology_box_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of ksat per class with linear quartiles and outlier counts.

    Columns: geol_prim STRING, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE, max DOUBLE,
        whisker_lo DOUBLE, whisker_hi DOUBLE, n_outliers BIGINT.
    """
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", "ksat"])
    s = s.filter(F.col("geol_prim").isNotNull() & F.col("ksat").isNotNull())
    return stats.box_stats(s, ["geol_prim"], "ksat", method="linear", with_outlier_count=True)


def ksat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil rows whose ksat lies beyond their class's Hazen whiskers.

    Columns: station_id STRING, geol_prim STRING, ksat DOUBLE, whisker_lo DOUBLE, whisker_hi DOUBLE,
        station_name STRING, state_outlet STRING.
    """
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", "ksat"])
    s = s.filter(F.col("geol_prim").isNotNull() & F.col("ksat").isNotNull())
    box = stats.box_stats(s, ["geol_prim"], "ksat", method="hazen").select("geol_prim", "whisker_lo", "whisker_hi")
    out = s.join(box, "geol_prim").filter(
        (F.col("ksat") < F.col("whisker_lo")) | (F.col("ksat") > F.col("whisker_hi"))
    )
    out = label_stations(out, sites_first(spark, data_dir), fallback=False)
    return out.select("station_id", "geol_prim", "ksat", "whisker_lo", "whisker_hi", "station_name", "state_outlet")


def _texture_rows(spark, data_dir) -> DataFrame:
    s = read_soils(spark, data_dir, ["station_id", "claya", "sanda", "geol_prim"])
    return s.filter(F.col("claya").isNotNull() & F.col("sanda").isNotNull() & F.col("geol_prim").isNotNull())


def clay_sand_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clay and sand of each complete soil row with station details.

    Columns: station_id STRING, claya DOUBLE, sanda DOUBLE, geol_prim STRING, station_name STRING,
        state_outlet STRING.
    """
    pts = _texture_rows(spark, data_dir).select("station_id", "claya", "sanda", "geol_prim")
    pts = label_stations(pts, sites_first(spark, data_dir), fallback=False)
    return pts.select("station_id", "claya", "sanda", "geol_prim", "station_name", "state_outlet")


def clay_sand_extent(spark: SparkSession, data_dir: str, headroom: float = 1.05) -> DataFrame:
    """Axis ranges of the texture scatter: 0 to headroom x the largest value.

    Columns: clay_lo DOUBLE, clay_hi DOUBLE, sand_lo DOUBLE, sand_hi DOUBLE, n_points BIGINT.
    """
    pts = _texture_rows(spark, data_dir)
    return pts.agg(
        F.lit(0.0).alias("clay_lo"),
        (F.lit(float(headroom)) * F.max("claya")).alias("clay_hi"),
        F.lit(0.0).alias("sand_lo"),
        (F.lit(float(headroom)) * F.max("sanda")).alias("sand_hi"),
        F.count(F.lit(1)).alias("n_points"),
    )


def lithology_by_geology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of each lithology class per geology class (not renormalised).

    Columns: geol_prim STRING, proportion STRING, mean_share DOUBLE.
    """
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", *LITHOLOGY]).filter(F.col("geol_prim").isNotNull())
    means = s.groupBy("geol_prim").agg(*[F.avg(c).alias(c) for c in LITHOLOGY])
    return means.unpivot(["geol_prim"], LITHOLOGY, "proportion", "mean_share")


def aridity_state_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazen box statistics of aridity across stations, per outlet state.

    Columns: state_outlet STRING, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE, max DOUBLE,
        whisker_lo DOUBLE, whisker_hi DOUBLE.
    """
    idx = read_table(spark, data_dir, "climate_indices", ["ID", "aridity"]).select(
        F.col("ID").alias("station_id"), "aridity"
    )
    states = sites_first(spark, data_dir).select("station_id", "state_outlet")
    j = idx.join(states, "station_id").filter(F.col("state_outlet").isNotNull() & F.col("aridity").isNotNull())
    return stats.box_stats(j, ["state_outlet"], "aridity", method="hazen")


def soil_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All soil rows with the twelve features zero-filled (geology untouched)."""
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", *SOIL_FEATURES])
    return s.fillna(0.0, subset=SOIL_FEATURES)


def soils_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled soil features as z-scores over all catchments.

    Columns: station_id STRING, unconsoldted DOUBLE, igneous DOUBLE, silicsed DOUBLE, carbnatesed
        DOUBLE, othersed DOUBLE, metamorph DOUBLE, sedvolc DOUBLE, oldrock DOUBLE, claya DOUBLE, sanda
        DOUBLE, ksat DOUBLE, solum_thickness DOUBLE.
    """
    z = learn.standardize(soil_features(spark, data_dir), SOIL_FEATURES)
    return z.select("station_id", *SOIL_FEATURES)


def lithology_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the two leading components of standardised lithology.

    Columns: station_id STRING, pc1 DOUBLE, pc2 DOUBLE, geol_prim STRING, station_name STRING,
        state_outlet STRING.
    """
    s = read_soils(spark, data_dir, ["station_id", "geol_prim", *LITHOLOGY]).fillna(0.0, subset=LITHOLOGY)
    z = learn.standardize(s, LITHOLOGY)
    scored = cluster.pca_scores(z, LITHOLOGY, k=2)
    out = label_stations(scored, sites_first(spark, data_dir), fallback=False)
    return out.select("station_id", "pc1", "pc2", "geol_prim", "station_name", "state_outlet")


def _kmeans(spark, data_dir, k, seed):
    cluster.check_k(k)
    feats = soil_features(spark, data_dir)
    z = learn.standardize(feats, SOIL_FEATURES)
    assigned = cluster.kmeans_assign(z, SOIL_FEATURES, k=k, seed=seed)
    originals = feats.select("station_id", *SOIL_FEATURES)
    profiles = cluster.cluster_profiles(assigned.select("station_id", "cluster").join(originals, "station_id"))
    return z, assigned, profiles


def soil_kmeans_assignments(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Cluster of each catchment by soil features, its name, and its PCA scores.

    Columns: station_id STRING, cluster INT, cluster_name STRING, pc1 DOUBLE, pc2 DOUBLE.
    """
    z, assigned, profiles = _kmeans(spark, data_dir, k, seed)
    scores = cluster.pca_scores(z, SOIL_FEATURES, k=2).select("station_id", "pc1", "pc2")
    out = assigned.select("station_id", "cluster").join(profiles.select("cluster", "cluster_name"), "cluster")
    return out.join(scores, "station_id").select("station_id", "cluster", "cluster_name", "pc1", "pc2")


def soil_kmeans_profiles(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Centroid of each soil cluster in original units, its size and name.

    Columns: cluster INT, n_sites BIGINT, unconsoldted DOUBLE, igneous DOUBLE, silicsed DOUBLE,
        carbnatesed DOUBLE, othersed DOUBLE, metamorph DOUBLE, sedvolc DOUBLE, oldrock DOUBLE, claya
        DOUBLE, sanda DOUBLE, ksat DOUBLE, solum_thickness DOUBLE, cluster_name STRING.
    """
    _, _, profiles = _kmeans(spark, data_dir, k, seed)
    return profiles.select("cluster", "n_sites", *SOIL_FEATURES, "cluster_name")


def state_soils(
    spark: SparkSession, data_dir: str, by_state: bool = True, states: list[str] | None = None
) -> DataFrame:
    """Soil rows grouped for linkage: by outlet state (only ``states``, if given), or all in one group."""
    s = soil_features(spark, data_dir).select("station_id", *SOIL_FEATURES)
    sites = sites_first(spark, data_dir).select("station_id", "state_outlet")
    if states is not None:
        sites = sites.filter(F.col("state_outlet").isin(list(states)))
    j = s.join(sites, "station_id")
    if by_state:
        j = j.filter(F.col("state_outlet").isNotNull()).withColumn("grp", F.col("state_outlet"))
    else:
        j = j.withColumn("grp", F.lit("all"))
    return j.drop("state_outlet")


def _linkage(spark, data_dir, by_state=True, states=None):
    grouped = state_soils(spark, data_dir, by_state, states)
    z = cluster.standardize_within(grouped, "grp", SOIL_FEATURES)
    return z, cluster.average_linkage(z, "grp", SOIL_FEATURES)


def soil_linkage_by_state(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    """Average-linkage merge table of each state's catchments.

    Columns: grp STRING, step INT, left BIGINT, right BIGINT, distance DOUBLE, size BIGINT, exact
        BOOLEAN.
    """
    _, (merges, _) = _linkage(spark, data_dir, True, states)
    return merges


def soil_linkage_leaf_order(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    """Dendrogram leaf order of each state's catchments.

    Columns: grp STRING, station_id STRING, leaf BIGINT, leaf_pos BIGINT.
    """
    _, (_, leaves) = _linkage(spark, data_dir, True, states)
    return leaves


def soil_linkage_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-linkage merge table of all catchments with a site, in one group.

    Columns: grp STRING, step INT, left BIGINT, right BIGINT, distance DOUBLE, size BIGINT, exact
        BOOLEAN.
    """
    _, (merges, _) = _linkage(spark, data_dir, False)
    return merges


def soil_clustered_heatmap(spark: SparkSession, data_dir: str, states: list[str] | None = None) -> DataFrame:
    """Within-state soil z-scores in dendrogram order, with row and column labels.

    Columns: grp STRING, station_id STRING, leaf_pos BIGINT, row_label STRING, feature STRING,
        feature_label STRING, z DOUBLE.
    """
    z, (_, leaves) = _linkage(spark, data_dir, True, states)
    sites = sites_first(spark, data_dir).select("station_id", "station_name", "state_outlet")
    rows = z.join(leaves.select("grp", "station_id", "leaf_pos"), ["grp", "station_id"]).join(
        sites, "station_id", "left"
    )
    rows = rows.withColumn(
        "row_label", F.concat(F.col("station_name"), F.lit(" ("), F.col("state_outlet"), F.lit(")"))
    )
    long = rows.unpivot(["grp", "station_id", "leaf_pos", "row_label"], SOIL_FEATURES, "feature", "z")
    return long.select(
        "grp", "station_id", "leaf_pos", "row_label", "feature", feature_label("feature").alias("feature_label"), "z"
    )


def flow_donor_catchments(spark: SparkSession, data_dir: str, donors: int = 5) -> DataFrame:
    """For every catchment without flow data, the gauged ones most alike in soils and geology.

    A hydrological model of an ungauged catchment can borrow their parameters.
    Likeness is the distance between z-scores of the twelve soil features over
    all catchments.  A catchment is gauged if it has a valid day of flow.

    Columns: station_id STRING, rank INT, donor_id STRING, distance DOUBLE.
    """
    z = soils_standardized(spark, data_dir)
    flow = read_table(spark, data_dir, "flow_daily", ["station_id", "streamflow"])
    gauged = flow.filter(is_valid("streamflow")).select("station_id").distinct()
    found = nearest_rows(
        z.join(gauged, "station_id", "left_anti"),
        z.join(gauged, "station_id", "left_semi"),
        "station_id",
        SOIL_FEATURES,
        donors,
    )
    return found.withColumnRenamed("donor", "donor_id")
