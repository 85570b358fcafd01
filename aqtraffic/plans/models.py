"""Model jobs: features, scaling, split, the forest and LSTM, metrics, tuning and reloading.

Feature rows number at most one per second of the day, so after the feature table is
written the model steps work on a small, fixed-size table; it is materialised once and
every fit reads it from there.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import features as FT
from ..operators import forest as RF
from ..operators import lstm as L
from ..operators.ordered import row_index
from ..schemas import FEATURES, LABEL, SCALED_COLUMNS
from ..session import new_output_dir
from ..sources.files import sink_parquet
from ..sources.tables import read_parquet
from .common import clean_points, clean_readings
from .reference_sql import CLEAN_READINGS_CTE, READINGS_HOURLY_CTE, clean_points_cte, with_ctes
from .saved import saved_step

SEED = 42
PRED_COLUMNS = ["model", "ts_second", "actual", "predicted"]
SCALED_OUTPUT = ["ts_second", "hour", "traffic_count", "no2", "pm25", "ozone", "co", "so2"]


# ---------------------------------------------------------------- inputs

def build_feature_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The per-second model input table, written for the later steps."""
    out = out_dir or new_output_dir(spark, "build_feature_table")
    sink_parquet(FT.feature_table(clean_points(spark, folder), clean_readings(spark, folder)), f"{out}/features")
    return read_parquet(spark, f"{out}/features")


def minmax_scale_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every feature and the label scaled to 0-1; the bounds are written for the inverse."""
    return _scaled(spark, folder, out_dir)[0]


def _scaled(spark: SparkSession, folder: str, out_dir: str | None = None):
    out = out_dir or new_output_dir(spark, "minmax_scale_features")
    feats = build_feature_table(spark, folder, out)
    bounds = FT.fit_minmax(feats)
    sink_parquet(bounds.coalesce(1), f"{out}/bounds")
    b = FT.bounds_dict(read_parquet(spark, f"{out}/bounds"))
    sink_parquet(FT.apply_minmax(feats, {c: b[c] for c in SCALED_COLUMNS}), f"{out}/scaled")
    return read_parquet(spark, f"{out}/scaled").select(*SCALED_OUTPUT), b, out


def train_test_split(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded split of the scaled rows with exactly ceil(share * n) test rows."""
    scaled = _scaled(spark, folder)[0]
    return FT.train_test_split(scaled, test_share, seed)


def to_sequences(spark: SparkSession, folder: str, layout: str = "steps") -> DataFrame:
    """Scaled rows shaped as recurrent-model input."""
    return FT.to_sequences(_scaled(spark, folder)[0], layout)


def model_inputs(spark: SparkSession, folder: str):
    """Scaled rows with ``is_test``, materialised, plus the bounds and the output folder."""
    def make(out: str) -> None:
        scaled = _scaled(spark, folder, out)[0]
        # At most one row per second of the day (86,400), so one file is a bounded size and
        # lets each of many parallel model fits run as a single task.
        sink_parquet(scaled.join(FT.train_test_split(scaled, 0.2, SEED), "ts_second").coalesce(1), f"{out}/split")

    out = saved_step(spark, folder, "model_inputs", SEED, make)
    return read_parquet(spark, f"{out}/split"), FT.bounds_dict(read_parquet(spark, f"{out}/bounds")), out


def _train_test(spark: SparkSession, folder: str):
    complete = RF.complete_rows(model_inputs(spark, folder)[0])
    return complete.filter(~F.col("is_test")), complete.filter(F.col("is_test"))


# ---------------------------------------------------------------- forest

def _forest(spark: SparkSession, folder: str) -> str:
    """Folder of the study's forest with its feature order and test predictions."""
    def make(out: str) -> None:
        train, test = _train_test(spark, folder)
        _save_forest(spark, RF.fit_forest(train, num_trees=100, max_depth=RF.UNLIMITED_DEPTH, seed=SEED), test, out)

    return saved_step(spark, folder, "forest", SEED, make)


def _save_forest(spark: SparkSession, model: PipelineModel, test: DataFrame, out: str) -> None:
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(i, f) for i, f in enumerate(FEATURES)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/feature_order")
    sink_parquet(RF.predict(model, test), f"{out}/predictions")


def forest_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The study's forest (100 bootstrapped trees, all features per split) on the train rows,
    saved with its feature order; returns its test predictions."""
    return read_parquet(spark, f"{_forest(spark, folder)}/predictions").select(*PRED_COLUMNS)


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in the trained forest, ranked."""
    rows = RF.importances(PipelineModel.load(f"{_forest(spark, folder)}/model"))
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of the forest's test predictions."""
    return E.regression_metrics(forest_train_predict(spark, folder))


# ---------------------------------------------------------------- LSTM

LSTM_EPOCHS = 50


def _lstm(spark: SparkSession, folder: str, epochs: int = LSTM_EPOCHS) -> str:
    """Folder of the study's LSTM with its test predictions and loss history."""
    def make(out: str) -> None:
        train, test = _train_test(spark, folder)
        history = _train_lstm(spark, FT.to_sequences(train), FT.to_sequences(test), L.LstmConfig(), epochs, out)
        sink_parquet(spark.createDataFrame([(e, tl, vl) for _, e, tl, vl in history],
                                           "epoch int, train_loss double, valid_loss double").coalesce(1),
                     f"{out}/history")

    return saved_step(spark, folder, "lstm", [SEED, epochs], make)


def _train_lstm(spark: SparkSession, train: DataFrame, test: DataFrame, cfg: L.LstmConfig, epochs: int, out: str):
    """Train one network, save it with its test predictions, and return its losses."""
    weights, history = L.fit(train, test, {0: cfg}, epochs, seed=SEED)
    _save_lstm(spark, f"{out}/model", weights[0], cfg)
    sink_parquet(L.predict(test, weights, {0: cfg}).select(
        F.lit("lstm").alias("model"), "ts_second", "actual", "predicted"), f"{out}/predictions")
    return history


def _save_lstm(spark: SparkSession, path: str, weights: np.ndarray, cfg: L.LstmConfig) -> None:
    """Weights as one row of doubles plus the configuration, in Parquet."""
    spark.createDataFrame([(json.dumps(L.config_dict(cfg)), [float(w) for w in weights])],
                          "config string, weights array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_lstm(spark: SparkSession, path: str):
    row = spark.read.parquet(path).first()
    return np.array(row["weights"]), L.LstmConfig(**json.loads(row["config"]))


def lstm_channel_curves(spark: SparkSession, folder: str, epochs: int = 100) -> DataFrame:
    """Learning curves of the study's second LSTM, which reads all features in one step; weights and test predictions are saved."""
    def make(out: str) -> None:
        train, test = (FT.to_sequences(df, "channels") for df in _train_test(spark, folder))
        history = _train_lstm(spark, train, test, L.LstmConfig(steps=1, channels=len(FEATURES)), epochs, out)
        sink_parquet(spark.createDataFrame([(e, tl, vl) for _, e, tl, vl in history],
                                           "epoch int, train_loss double, valid_loss double").coalesce(1), f"{out}/history")

    return read_parquet(spark, f"{saved_step(spark, folder, 'lstm_channels', [SEED, epochs], make)}/history")


def lstm_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The study's two-layer LSTM trained data-parallel for 50 epochs; its test predictions."""
    return read_parquet(spark, f"{_lstm(spark, folder)}/predictions").select(*PRED_COLUMNS)


def lstm_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation loss per epoch of the LSTM training."""
    return read_parquet(spark, f"{_lstm(spark, folder)}/history")


def _both(spark: SparkSession, folder: str) -> DataFrame:
    return forest_train_predict(spark, folder).unionByName(lstm_train_predict(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics per model family with the better one marked; written as a table."""
    out = new_output_dir(spark, "compare_models")
    sink_parquet(E.compare_models(_both(spark, folder)).coalesce(1), f"{out}/model_comparison")
    return read_parquet(spark, f"{out}/model_comparison")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width residual bins per model."""
    return E.residual_histogram(_both(spark, folder), 30)


def cumulative_abs_error(spark: SparkSession, folder: str) -> DataFrame:
    """Running absolute error per model over the test rows in time order."""
    return E.cumulative_abs_error(_both(spark, folder))


def value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Joint range of actual and predicted values per model."""
    return E.prediction_range(_both(spark, folder))


# ---------------------------------------------------------------- grouped evaluation

def grouped_split_evaluation(spark: SparkSession, folder: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Forest scored on whole hours held out: each hour in one of five seeded folds."""
    data, _, _ = model_inputs(spark, folder)
    rows = RF.complete_rows(data).withColumn("_hour", F.hour("ts_second"))
    hours = rows.select("_hour").distinct().withColumn("_h", F.xxhash64(F.lit(seed), F.col("_hour")))
    ranked = row_index(hours, ["_h", "_hour"], name="_rank")
    fold_of = ranked.select("_hour", (F.col("_rank") % folds).cast("int").alias("fold"))
    tagged = rows.join(F.broadcast(fold_of), "_hour").coalesce(1).checkpoint(eager=True)

    def one(k: int):
        model = RF.fit_forest(tagged.filter(F.col("fold") != k), num_trees=100, seed=seed)
        preds = RF.predict(model, tagged.filter(F.col("fold") == k))
        m = E.regression_metrics(preds).first()
        hours_k = tagged.filter(F.col("fold") == k).select("_hour").distinct().count()
        return (k, hours_k, m["n"] if m else 0, m["r2"] if m else None, m["mse"] if m else None)

    with ThreadPoolExecutor(max_workers=folds) as pool:
        results = list(pool.map(one, range(folds)))
    return spark.createDataFrame(results, "fold int, hours long, rows long, r2 double, mse double")


# ---------------------------------------------------------------- tuning

def _folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    keyed = train.withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col("ts_second")))
    ranked = row_index(keyed, ["_h", "ts_second"], name="_rank")
    return ranked.withColumn("_fold", (F.col("_rank") % folds).cast("int")).drop("_h", "_rank", "_range")


def tuned_forest(spark: SparkSession, folder: str, settings: list[tuple] | None = None, folds: int = 5) -> str:
    """Folder of the search's scores and the refitted best forest with its test predictions."""
    settings = settings or RF.grid()

    def make(out: str) -> None:
        train, test = _train_test(spark, folder)
        data = _folds(train, folds, SEED).coalesce(1).checkpoint(eager=True).persist()
        scores = RF.cross_validate(data, settings, folds, SEED)
        data.unpersist()
        best = min(settings, key=lambda s: (-scores[s], s))
        refit = RF.fit_forest(train, num_trees=best[0], max_depth=best[1], min_split=best[2], min_leaf=best[3],
                              seed=SEED)
        _save_forest(spark, refit, test, out)
        sink_parquet(spark.createDataFrame([(*s, scores[s], s == best) for s in settings],
                                           "num_trees int, max_depth int, min_split int, min_leaf int, "
                                           "mean_r2 double, is_best boolean").coalesce(1), f"{out}/search")

    return saved_step(spark, folder, "forest_search", [SEED, settings, folds], make)


def forest_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """81 forest settings scored by 5-fold mean R^2; the best is refit on all train rows and saved."""
    return read_parquet(spark, f"{tuned_forest(spark, folder)}/search")


def tuning_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-validated score per tree count and depth (unlimited depth kept as 30)."""
    g = forest_grid_search(spark, folder)
    return g.groupBy("num_trees", "max_depth").agg(F.avg("mean_r2").alias("mean_score"),
                                                   F.count(F.lit(1)).alias("settings"))


UNITS = [32, 64, 96, 128]
DROPOUTS = [0.1, 0.2, 0.3, 0.4, 0.5]
DENSE = [16, 32, 48, 64]
RATES = [0.001, 0.0005, 0.0001]


def lstm_trials(n: int = 10, seed: int = SEED) -> list[tuple]:
    """Seeded random settings: (trial_id, units1, units2, dropout1, dropout2, dense_units, rate)."""
    rng = random.Random(seed)
    return [(i, rng.choice(UNITS), rng.choice(UNITS), rng.choice(DROPOUTS), rng.choice(DROPOUTS),
             rng.choice(DENSE), rng.choice(RATES)) for i in range(n)]


def _lstm_losses(spark: SparkSession, folder: str, trials: int, epochs: int) -> DataFrame:
    """Every trial's settings and validation loss; kept apart from the retraining, which can then
    start again by itself after a loss of the session."""
    def make(out: str) -> None:
        train, test = (FT.to_sequences(df) for df in _train_test(spark, folder))
        table = lstm_trials(trials)
        _, history = L.fit(train, test, {t[0]: _trial_config(t) for t in table}, epochs, seed=SEED)
        loss = {t: float(vl) for t, e, _, vl in history if e == epochs}
        best = min(loss, key=lambda t: (loss[t], t))
        sink_parquet(spark.createDataFrame([(*t, loss[t[0]], t[0] == best) for t in table],
                                           "trial_id int, units1 int, units2 int, dropout1 double, dropout2 double, "
                                           "dense_units int, learning_rate double, val_loss double, "
                                           "is_best boolean").coalesce(1), f"{out}/search")

    return read_parquet(spark, f"{saved_step(spark, folder, 'lstm_trials', [SEED, trials, epochs], make)}/search")


def _trial_config(t: Sequence) -> L.LstmConfig:
    return L.LstmConfig(units1=t[1], units2=t[2], dropout1=t[3], dropout2=t[4], dense_units=t[5],
                        dense_activation="relu", learning_rate=t[6])


def tuned_lstm(spark: SparkSession, folder: str, trials: int = 10, epochs: int = 10, final_epochs: int = 50) -> str:
    """Folder of the search's losses and the retrained best network with its test predictions."""
    def make(out: str) -> None:
        losses = _lstm_losses(spark, folder, trials, epochs)
        best = _trial_config(losses.filter("is_best").first())
        train, test = (FT.to_sequences(df) for df in _train_test(spark, folder))
        _train_lstm(spark, train, test, best, final_epochs, out)
        sink_parquet(losses.coalesce(1), f"{out}/search")

    return saved_step(spark, folder, "lstm_search", [SEED, trials, epochs, final_epochs], make)


def lstm_random_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten seeded LSTM settings, 10 epochs each, scored by validation loss; the best retrained for 50."""
    return read_parquet(spark, f"{tuned_lstm(spark, folder)}/search")


def unseen_hours_comparison(spark: SparkSession, folder: str, settings: list[tuple] | None = None, trials: int = 10,
                            epochs: int = 10, final_epochs: int = 50, out_dir: str | None = None) -> DataFrame:
    """Both model families tuned on validation hours, then compared once on test hours that nothing has seen.

    Hours are whole: no hour of day has rows in two parts. Scaler bounds come from the train hours alone. Every
    trial with its validation error, both retrained models and the test predictions are written.
    """
    out, settings = out_dir or new_output_dir(spark, "unseen_hours"), settings or RF.grid()
    schema = ("model string, settings string, train_hours long, valid_hours long, test_hours long, test_rows long, "
              "valid_mse double, test_mse double, test_r2 double")
    rows = RF.complete_rows(read_parquet(spark, f"{model_inputs(spark, folder)[2]}/features"))
    hours = [r["hour"] for r in rows.select("hour").distinct().orderBy(F.xxhash64(F.lit(SEED), "hour"), "hour").collect()]
    share = math.ceil(len(hours) / 5)
    parts = {"test": hours[:share], "valid": hours[share: 2 * share], "train": hours[2 * share:]}
    if not parts["train"]:
        return spark.createDataFrame([], schema)
    bounds = FT.bounds_dict(FT.fit_minmax(rows.where(F.col("hour").isin(parts["train"]))))
    part = F.when(F.hour("ts_second").isin(parts["test"]), "test").when(F.hour("ts_second").isin(parts["valid"]), "valid").otherwise("train")
    # At most one row per second of the day, read by many parallel fits.
    sink_parquet(FT.apply_minmax(rows, {c: bounds[c] for c in SCALED_COLUMNS}).withColumn("part", part).coalesce(1), f"{out}/rows")
    scaled = read_parquet(spark, f"{out}/rows")
    train, valid, test = (scaled.where(F.col("part") == p) for p in ("train", "valid", "test"))
    unit = (bounds[LABEL][1] - bounds[LABEL][0]) ** 2 or 1.0  # squared label units of a scaled error

    errors = RF.cross_validate(scaled.where("part != 'test'").withColumn("_fold", (F.col("part") == "train").cast("int")), settings, 1, SEED, metric="mse")
    forest = min(settings, key=lambda s: (errors[s], s))
    table = lstm_trials(trials)
    sequences = {p: FT.to_sequences(df) for p, df in (("train", train), ("valid", valid), ("test", test), ("both", train.unionByName(valid)))}
    _, history = L.fit(sequences["train"], sequences["valid"], {t[0]: _trial_config(t) for t in table}, epochs, seed=SEED)
    losses = {t: float(loss) for t, e, _, loss in history if e == epochs}
    network = min(table, key=lambda t: (losses[t[0]], t[0]))
    tried = [("forest", forest_text(s), errors[s] * unit, s == forest) for s in settings] + [("lstm", lstm_text(t), losses[t[0]] * unit, t == network) for t in table]
    sink_parquet(spark.createDataFrame(tried, "model string, settings string, valid_mse double, is_best boolean").coalesce(1), f"{out}/trials")

    _save_forest(spark, RF.fit_forest(train.unionByName(valid), num_trees=forest[0], max_depth=forest[1], min_split=forest[2], min_leaf=forest[3], seed=SEED), test, f"{out}/forest")
    _train_lstm(spark, sequences["both"], sequences["test"], _trial_config(network), final_epochs, f"{out}/lstm")
    predicted = read_parquet(spark, f"{out}/forest/predictions").select(*PRED_COLUMNS).unionByName(read_parquet(spark, f"{out}/lstm/predictions").select(*PRED_COLUMNS))
    best = read_parquet(spark, f"{out}/trials").where("is_best").select(F.col("model").alias("_m"), "settings", "valid_mse")
    counts = [F.lit(len(parts[p])).cast("long").alias(f"{p}_hours") for p in ("train", "valid", "test")]
    return E.regression_metrics(predicted).join(best, F.col("model") == F.col("_m")).select(
        "model", "settings", *counts, F.col("n").alias("test_rows"), "valid_mse", (F.col("mse") * unit).alias("test_mse"), F.col("r2").alias("test_r2"))


def forest_text(setting: Sequence) -> str:
    return ", ".join(f"{name}={v}" for name, v in zip(["num_trees", "max_depth", "min_split", "min_leaf"], setting))


def lstm_text(trial: Sequence) -> str:
    """The settings of a trial, whose first value is its number."""
    return ", ".join(f"{name}={v}" for name, v in zip(["units1", "units2", "dropout1", "dropout2", "dense_units", "learning_rate"], trial[1:]))


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """The best setting of each search as ``name=value`` text with its score."""
    f = forest_grid_search(spark, folder).filter("is_best").first()
    lt = lstm_random_search(spark, folder).filter("is_best").first()
    fs, ls = forest_text(f), lstm_text(lt)
    return spark.createDataFrame([("forest", fs, float(f["mean_r2"])), ("lstm", ls, float(lt["val_loss"]))],
                                 "model string, settings string, score double")


def best_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test R^2 and MSE of the tuned forest and tuned LSTM on the same metric."""
    preds = read_parquet(spark, f"{tuned_forest(spark, folder)}/predictions").unionByName(
        read_parquet(spark, f"{tuned_lstm(spark, folder)}/predictions"))
    return E.regression_metrics(preds).select("model", F.col("r2").alias("test_r2"), F.col("mse").alias("test_mse"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved tuned models, bounds and feature order in a new session and re-predict."""
    _, _, inputs = model_inputs(spark, folder)
    saved = {"forest": tuned_forest(spark, folder), "lstm": tuned_lstm(spark, folder)}
    fresh = spark.newSession()
    order = [r["feature"] for r in fresh.read.parquet(f"{saved['forest']}/feature_order").orderBy("position").collect()]
    bounds = FT.bounds_dict(fresh.read.parquet(f"{inputs}/bounds"))
    # Scaled again from the unscaled features, so that the reloaded bounds are put to use.
    tested = fresh.read.parquet(f"{inputs}/split").filter(F.col("is_test")).select("ts_second")
    test = FT.apply_minmax(fresh.read.parquet(f"{inputs}/features"), {c: bounds[c] for c in SCALED_COLUMNS}) \
        .join(tested, "ts_second").dropna(subset=[*order, LABEL])
    w, cfg = load_lstm(fresh, f"{saved['lstm']}/model")
    after = {"forest": RF.predict(PipelineModel.load(f"{saved['forest']}/model"), test),
             "lstm": L.predict(FT.to_sequences(test, features=order), {0: w}, {0: cfg})}
    rows = []
    for name in ("forest", "lstm"):
        before = fresh.read.parquet(f"{saved[name]}/predictions").select("ts_second", "predicted")
        now = after[name].select("ts_second", F.col("predicted").alias("_again"))
        r = before.join(now, "ts_second").agg(F.count(F.lit(1)).alias("rows"),
                                              F.max(F.abs(F.col("predicted") - F.col("_again"))).alias("diff")).first()
        rows.append((name, r["rows"], float(r["diff"]) if r["diff"] is not None else 0.0, ",".join(order)))
    return spark.createDataFrame(rows, "model string, rows long, max_abs_diff double, features string")


# ---------------------------------------------------------------- reference statements (DuckDB)

_FEATURES_CTE = """n AS (SELECT hour(ts) AS h, count(*) AS n FROM clean GROUP BY 1),
m AS (SELECT hour(ts) AS h, count(*) AS m FROM readings GROUP BY 1),
wide AS (SELECT hour,
                max(mean_value) FILTER (WHERE indicator = 'NO2') AS no2,
                max(mean_value) FILTER (WHERE indicator = 'PM2.5') AS pm25,
                max(mean_value) FILTER (WHERE indicator = 'Ozone') AS ozone,
                max(mean_value) FILTER (WHERE indicator = 'CO') AS co,
                max(mean_value) FILTER (WHERE indicator = 'SO2') AS so2,
                count(mean_value) AS present FROM rh GROUP BY hour),
sec AS (SELECT DISTINCT date_trunc('second', ts) AS ts_second FROM clean),
features AS (
    SELECT s.ts_second, CAST(hour(s.ts_second) AS INTEGER) AS hour, n.n * m.m AS traffic_count,
           w.no2, w.pm25, w.ozone, w.co, w.so2
    FROM sec s JOIN wide w ON hour(s.ts_second) = w.hour JOIN n ON n.h = w.hour JOIN m ON m.h = w.hour
    WHERE w.present > 0)"""

BUILD_FEATURE_TABLE_SQL = with_ctes(clean_points_cte(), CLEAN_READINGS_CTE, READINGS_HOURLY_CTE, _FEATURES_CTE,
                                    query="SELECT * FROM features")


def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
            f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}")


_SCALED_CTE = "scaled AS (SELECT ts_second, " + ", ".join(
    _scaled_sql(c) for c in ["hour", "traffic_count", "no2", "pm25", "ozone", "co", "so2"]) + " FROM features)"

MINMAX_SCALE_FEATURES_SQL = with_ctes(clean_points_cte(), CLEAN_READINGS_CTE, READINGS_HOURLY_CTE, _FEATURES_CTE,
                                      _SCALED_CTE, query="SELECT * FROM scaled")

TO_SEQUENCES_SQL = with_ctes(
    clean_points_cte(), CLEAN_READINGS_CTE, READINGS_HOURLY_CTE, _FEATURES_CTE, _SCALED_CTE,
    query="""SELECT ts_second, [[hour], [traffic_count], [no2], [ozone], [co], [so2]] AS x, pm25 AS label
             FROM scaled""")
