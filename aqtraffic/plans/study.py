"""The whole study from raw tables to written outputs, in the order the analysis runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from . import hourly, models, space, traffic


def study_entry_point(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean traffic, match stations, correlate by hour, build features, train and compare models.

    Every step writes its output under ``out_dir``; the result lists each step with the row
    count of what it produced.
    """
    out = out_dir or new_output_dir(spark, "study")
    steps = [
        ("clean_traffic_points", lambda: traffic.clean_traffic_points(spark, folder, out_dir=f"{out}/clean")),
        ("traffic_nearest_station", lambda: space.traffic_nearest_station(spark, folder, out_dir=f"{out}/sites")),
        ("hourly_traffic_correlation",
         lambda: hourly.hourly_traffic_correlation(spark, folder, out_dir=f"{out}/hourly")),
        ("joined_hourly_correlation",
         lambda: hourly.joined_hourly_correlation(spark, folder, out_dir=f"{out}/joined")),
        ("build_feature_table", lambda: models.build_feature_table(spark, folder, out_dir=f"{out}/features")),
        ("forest_train_predict", lambda: models.forest_train_predict(spark, folder)),
        ("lstm_train_predict", lambda: models.lstm_train_predict(spark, folder)),
        ("compare_models", lambda: models.compare_models(spark, folder)),
    ]
    rows = []
    for name, run in steps:
        rows.append((name, run().count()))
    return spark.createDataFrame(rows, "step string, output_rows long").withColumn("output_dir", F.lit(out))
