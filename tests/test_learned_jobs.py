"""The learned attribute jobs against what their results promise."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler

from hydrolake.operators import learn
from hydrolake.operators.forest import fit_forest
from hydrolake.plans import learned, soil


def test_boosted_flow_scores(spark, medium_dir):
    score = learned.bfi_gbt_scores(spark, medium_dir).collect()
    assert len(score) == 3 and all(r.importance >= 0 for r in score)
    assert sum(r.importance for r in score) == pytest.approx(1.0)


def test_network_scores_describe_its_predictions(spark, medium_dir):
    rows = learned.bfi_network_predictions(spark, medium_dir).toPandas()
    score = learned.bfi_network_scores(spark, medium_dir).first()
    error = rows["actual"] - rows["predicted"]
    assert len(rows) == score.n_test and rows["station_id"].is_unique
    assert score.rmse == pytest.approx(math.sqrt((error**2).mean()))


def test_network_loss_falls_over_all_epochs(spark, medium_dir):
    losses = learned.bfi_network_loss(spark, medium_dir).orderBy("epoch").collect()
    assert [r.epoch for r in losses] == list(range(1, 101))
    assert losses[-1].loss < losses[0].loss


def test_heatmap_rows_follow_the_leaf_order(spark, small_dir):
    cells = soil.soil_clustered_heatmap(spark, small_dir).collect()
    leaves = soil.soil_linkage_leaf_order(spark, small_dir).collect()
    assert {(r.grp, r.station_id, r.leaf_pos) for r in cells} == {(r.grp, r.station_id, r.leaf_pos) for r in leaves}
    assert len(cells) == 12 * len(leaves)


def test_boosted_predictions_beat_the_mean(spark, large_dir):
    rows = learned.bfi_gbt_predictions(spark, large_dir).toPandas()
    error, spread = rows["actual"] - rows["predicted"], rows["actual"] - rows["actual"].mean()
    assert rows["station_id"].is_unique and (error**2).sum() < 0.8 * (spread**2).sum()


def test_boosted_importances_are_ranked(spark, medium_dir):
    top = learned.gbt_feature_importance(spark, medium_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)
    assert all(r.importance >= 0 for r in top) and sum(r.importance for r in top) <= 1 + 1e-9


def test_forest_is_fitted_in_independent_parts(spark):
    rows = spark.range(60).selectExpr("double(id % 12) AS a", "double(id % 7) AS b", "double(3 * (id % 12) + id % 7) AS y")
    va, forest = learn.fit_trees(rows, ["a", "b"], "y", "rf", trees=12, seed=7)
    trees = [tree for part in forest.parts for tree in part.trees]
    assert len(forest.parts) > 1 and len(trees) == 12
    assert forest.featureImportances.toArray().sum() == pytest.approx(1.0)

    one = rows.filter("a = 3 AND b = 3").limit(1)
    features = va.transform(one).first()["_features"]
    predicted = learn.predict(va, forest, one, ["a"], "y").first()["predicted"]
    each = [tree.predict(features) for tree in trees]
    assert predicted == pytest.approx(sum(each) / 12) and len(set(each)) > 1

    again = learn.fit_trees(rows, ["a", "b"], "y", "rf", trees=12, seed=7)[1]
    assert [tree.predict(features) for part in again.parts for tree in part.trees] == each


def test_forest_trees_grow_past_thirty_levels(spark):
    # Each split of such labels parts off the largest one, so a tree is as deep as it has rows.
    rows = spark.range(80).selectExpr("double(id) AS a", "pow(3D, id) AS y")
    va, forest = learn.fit_trees(rows, ["a"], "y", "rf", trees=4, seed=7)
    features = [r["_features"] for r in va.transform(rows).collect()]
    for tree in (tree for part in forest.parts for tree in part.trees):
        assert len({tree.predict(f) for f in features}) > 40


def test_large_nodes_are_split_before_a_task_grows_them(spark):
    rows = spark.range(900).selectExpr("double(id) AS a", "double(id * 7 % 900) AS b", "sin(id / 90) + (id * 7 % 900) / 300 AS y")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="_features").transform(rows).withColumnRenamed("y", "_label")
    fitted = fit_forest(data, trees=3, seed=5, rows_per_subtree=100)
    assert fitted.splits and max(len(r["feature"]) for r in fitted.subtrees.collect()) < 2 * 100
    assert fitted.featureImportances.toArray().sum() == pytest.approx(1.0)

    scored = fitted.transform(data).collect()
    assert len(scored) == 900 and sum((r["prediction"] - r["_label"]) ** 2 for r in scored) / 900 < 0.01
    for r in scored[::100]:
        assert r["prediction"] == pytest.approx(sum(tree.predict(r["_features"]) for tree in fitted.parts) / 3)


def test_equal_features_share_their_importance(spark):
    rows = spark.range(60).selectExpr("double(id) AS a", "double(2 * id) AS b", "double(id * id) AS y")
    shares = learn.fit_trees(rows, ["a", "b"], "y", "rf", trees=40, seed=7)[1].featureImportances.toArray()
    assert min(shares) > 0.2 and sum(shares) == pytest.approx(1.0)
