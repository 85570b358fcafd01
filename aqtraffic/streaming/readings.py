"""Hour-of-day pollutant means kept over a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import hour_of
from ..operators.ingest import READING_COLUMNS, normalise_readings
from .common import batch_writer, file_stream, read_batches, run_available, use_disk_state


def readings_hourly_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the hourly means over readings arriving in any order.

    Normalised rows pass a checkpointed de-duplication on all six columns, so a reading sent
    again in any later batch counts once. Each batch writes per-hour partial sums; the means
    are the totals' ratios, which equal the batch job's means.
    """
    use_disk_state(spark)
    stream = file_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    norm = normalise_readings(stream).filter("_valid").select(*READING_COLUMNS).dropDuplicates(READING_COLUMNS)
    writer = norm.writeStream.foreachBatch(batch_writer(out_dir, {
        "partials": lambda b: b.groupBy(hour_of("ts").alias("hour"), "indicator").agg(
            F.sum("value").alias("total"), F.count("value").alias("values"), F.count(F.lit(1)).alias("readings")),
    }))
    run_available(writer, checkpoint)
    parts = read_batches(spark, f"{out_dir}/partials", ["hour", "indicator", "total", "values", "readings"])
    agg = parts.groupBy("hour", "indicator").agg(F.sum("total").alias("_t"), F.sum("values").alias("_v"),
                                                 F.sum("readings").cast("long").alias("readings"))
    return agg.select("hour", "indicator", F.when(F.col("_v") > 0, F.col("_t") / F.col("_v")).alias("mean_value"),
                      "readings")
