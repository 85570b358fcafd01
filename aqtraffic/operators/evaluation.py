"""Prediction metrics and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import running_sum
from .summaries import histogram, value_range

METRIC_COLUMNS = ["model", "n", "mae", "mse", "rmse", "r2"]


def residuals(preds: DataFrame) -> DataFrame:
    return preds.withColumn("residual", F.col("actual") - F.col("predicted"))


def regression_metrics(preds: DataFrame) -> DataFrame:
    """Per model over complete pairs: n, MAE, MSE, RMSE and R^2 = 1 - MSE / population variance."""
    ok = preds.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    err = F.col("actual") - F.col("predicted")
    g = ok.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                F.avg(err * err).alias("mse"), F.var_pop("actual").alias("_var"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return g.select("model", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def compare_models(preds: DataFrame, preferred: str = "forest") -> DataFrame:
    """Metrics per model with ``best`` marking the higher R^2 (ties go to ``preferred``)."""
    m = regression_metrics(preds)
    w = Window.orderBy(F.desc_nulls_last("r2"), (F.col("model") != preferred).cast("int"), "model")
    return m.withColumn("best", F.row_number().over(w) == 1).select(*METRIC_COLUMNS, "best")


def cumulative_abs_error(preds: DataFrame) -> DataFrame:
    """Per model in time order, each row's absolute error and the running total (nulls add 0)."""
    base = preds.select("model", "ts_second", F.abs(F.col("actual") - F.col("predicted")).alias("abs_error"))
    out = running_sum(base, ["ts_second"], "abs_error", "cum_abs_error", by=["model"])
    return out.select("model", "ts_second", "abs_error", F.col("cum_abs_error").cast("double"))


def residual_histogram(preds: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(residuals(preds), "residual", bins, "model", "residuals")


def prediction_range(preds: DataFrame) -> DataFrame:
    return value_range(preds, ["actual", "predicted"], by="model")
