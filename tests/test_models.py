"""Model steps: exact split, scaling, metrics, histograms, forest quality and the LSTM kernel."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqtraffic.operators import evaluation as E
from aqtraffic.operators import features as FT
from aqtraffic.operators import forest as RF
from aqtraffic.operators import lstm as L


def _secs(n):
    return [dt.datetime(1900, 1, 1) + dt.timedelta(seconds=7 * i) for i in range(n)]


def test_split_is_exact_and_stable(spark):
    df = spark.createDataFrame([(t,) for t in _secs(101)], "ts_second timestamp_ntz")
    a = {r.ts_second: r.is_test for r in FT.train_test_split(df, 0.2, 42).collect()}
    b = {r.ts_second: r.is_test for r in FT.train_test_split(df.repartition(7), 0.2, 42).collect()}
    c = {r.ts_second: r.is_test for r in FT.train_test_split(df, 0.2, 7).collect()}
    assert sum(a.values()) == 21 and a == b and a != c


def test_minmax_constant_and_nulls(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, None, 5.0), (3, 4.0, None)], "ts_second int, a double, b double")
    bounds = FT.bounds_dict(FT.fit_minmax(df, ["a", "b"]))
    got = {r.ts_second: (r.a, r.b) for r in FT.apply_minmax(df, bounds).collect()}
    assert got == {1: (0.0, 0.0), 2: (None, 0.0), 3: (1.0, None)}


def test_metrics_and_ties(spark):
    rows = [("forest", 1, 1.0, 1.5), ("forest", 2, 2.0, 2.0), ("forest", 3, 3.0, None),
            ("lstm", 1, 1.0, 1.5), ("lstm", 2, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "model string, ts_second int, actual double, predicted double")
    m = {r.model: r for r in E.compare_models(df).collect()}
    assert m["forest"].n == 2 and m["forest"].mae == pytest.approx(0.25) and m["forest"].mse == pytest.approx(0.125)
    assert m["forest"].r2 == pytest.approx(1 - 0.125 / 0.25)
    assert m["forest"].best and not m["lstm"].best


def test_lstm_gradient_matches_finite_differences():
    cfg = L.LstmConfig(units1=4, units2=3, dense_units=3, dropout1=0.0, dropout2=0.0, dense_activation="relu")
    vec = L.init_weights(cfg, 5)
    rng = np.random.default_rng(1)
    x, y = rng.random((5, 6, 1)), rng.random(5)
    _, grad = L.loss_and_grad(vec, cfg, x, y)
    eps = 1e-6
    num = np.array([(L.loss_and_grad(vec + eps * e, cfg, x, y)[0] - L.loss_and_grad(vec - eps * e, cfg, x, y)[0])
                    / (2 * eps) for e in np.eye(len(vec))])
    assert np.max(np.abs(num - grad)) < 1e-7


def test_lstm_size():
    assert L.n_weights(L.LstmConfig()) == 31901


def test_lstm_shards_are_averaged_before_they_are_fetched(spark):
    rows = spark.range(60).selectExpr("id AS ts_second", "array(array(id / 60D)) AS x", "id / 60D AS label")
    cfg = L.LstmConfig(units1=2, units2=2, dense_units=2, steps=1)
    weights = L.init_weights(cfg, 1).astype(L.PRECISION)
    states = {t: (weights, np.zeros_like(weights), np.zeros_like(weights), 0) for t in (0, 1)}
    data = L.shard_rows(rows.where("ts_second % 5 > 0"), rows.where("ts_second % 5 = 0"), 4)
    merged = L.run_epoch(data, states, {0: cfg, 1: cfg}, 1, 42)
    assert sorted(r["trial"] for r in merged) == [0, 1]
    assert all(len(r["weights"]) == 4 * L.n_weights(cfg) and r["train_loss"] > 0 and r["valid_loss"] > 0 for r in merged)


def test_lstm_learns_planted_signal(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i, t in enumerate(_secs(600)):
        x = rng.random(6)
        rows.append((t, [[float(v)] for v in x], float(0.2 + 0.6 * x[2])))
    df = spark.createDataFrame(rows, "ts_second timestamp_ntz, x array<array<double>>, label double")
    train, valid = df.filter(F.second("ts_second") % 5 != 0), df.filter(F.second("ts_second") % 5 == 0)
    cfg = L.LstmConfig(units1=8, units2=8, dense_units=4)
    weights, history = L.fit(train, valid, {0: cfg}, epochs=15, shards=3)
    assert history[-1][2] < history[0][2]
    preds = L.predict(valid, weights, {0: cfg}).withColumn("model", F.lit("lstm"))
    assert E.regression_metrics(preds).first().r2 > 0


def test_forest_on_features(spark):
    folder = os.path.join(os.environ.get("TEST_DATA_DIR", ""), "sf0.001")
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    from aqtraffic.plans import models
    preds = models.forest_train_predict(spark, folder)
    m = E.regression_metrics(preds).first()
    assert m.r2 >= 0.9
    data, _, _ = models.model_inputs(spark, folder)
    lo, hi = data.filter(~F.col("is_test")).agg(F.min("pm25"), F.max("pm25")).first()
    assert preds.filter((F.col("predicted") < lo - 1e-9) | (F.col("predicted") > hi + 1e-9)).count() == 0
    imp = models.forest_feature_importance(spark, folder).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0) and sorted(r.rank for r in imp) == list(range(1, 7))
    assert set(RF.complete_rows(data).columns) >= {"hour", "pm25"}


def test_shared_fits_score_like_own_fits(spark):
    """Leading trees average over themselves, and a depth limit that cuts trees is fitted by itself."""
    rng = np.random.default_rng(3)
    rows = [(i, *map(float, rng.random(6)), i % 2) for i in range(120)]
    df = spark.createDataFrame(rows, ["ts_second", *RF.FEATURES, "_fold"]).withColumn(
        "pm25", F.col("hour") * 2 + F.col("no2"))
    df = df.coalesce(1).cache()
    model = RF.fit_forest(df, num_trees=4, seed=1)
    vec = model.stages[0].transform(df).first()["_features"]
    trees = [t.predict(vec) for t in model.stages[-1].trees]
    for n in (1, 3, 4):
        assert RF.leading_trees(model, n).transform(df).first()["predicted"] == pytest.approx(np.mean(trees[:n]))
    settings = [(4, d, 2, leaf) for d in (30, 29, 2) for leaf in (1, 4)]
    got = RF.cross_validate(df, settings, folds=2, seed=1)
    for s in settings:
        own = [E.regression_metrics(RF.predict(
            RF.fit_forest(df.filter(F.col("_fold") != k), num_trees=4, max_depth=s[1], min_leaf=s[3], seed=1),
            df.filter(F.col("_fold") == k))).first().r2 for k in (0, 1)]
        assert got[s] == pytest.approx(np.mean(own))


def test_saved_steps_follow_settings_and_files(spark, tmp_path):
    from aqtraffic.plans.saved import saved_step
    made = []

    def step(settings):
        return saved_step(spark, str(tmp_path), "step", settings, made.append, tables=("t",))

    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    first = step(1)
    assert step(1) == first and step(2) != first and len(made) == 2
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert step(1) != first and len(made) == 3


def test_comparison_on_unseen_hours(spark, tmp_path):
    from aqtraffic.plans import models
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {r.model: r for r in models.unseen_hours_comparison(spark, folder, [(2, 30, 2, 1), (3, 5, 2, 1)], 2, 1, 1, f"{tmp_path}/out").collect()}
    rows = spark.read.parquet(f"{tmp_path}/out/rows").withColumn("hour", F.hour("ts_second"))
    assert rows.select("hour").distinct().count() == rows.select("hour", "part").distinct().count()  # hours are whole
    bounds = rows.where("part = 'train'").agg(F.min("traffic_count"), F.max("traffic_count")).first()
    assert tuple(bounds) == (0.0, 1.0)
    sizes = {r.part: r.n for r in rows.groupBy("part").agg(F.count_distinct("hour").alias("n")).collect()}
    trials = spark.read.parquet(f"{tmp_path}/out/trials").collect()
    assert len(trials) == 4 and set(found) == {"forest", "lstm"}
    for name, r in found.items():
        assert (r.train_hours, r.valid_hours, r.test_hours) == (sizes["train"], sizes["valid"], sizes["test"])
        assert r.test_rows == rows.where("part = 'test'").count()
        assert r.valid_mse == min(t.valid_mse for t in trials if t.model == name) and r.settings in {t.settings for t in trials if t.is_best}


def test_channel_curves(spark):
    from aqtraffic.plans import models
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    curve = models.lstm_channel_curves(spark, folder, epochs=3).orderBy("epoch").collect()
    assert [r.epoch for r in curve] == [1, 2, 3] and curve[-1].train_loss < curve[0].train_loss and all(r.valid_loss >= 0 for r in curve)
