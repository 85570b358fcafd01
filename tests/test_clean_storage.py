"""What cleaning the traffic points leaves on disk."""

from datetime import datetime

from aqtraffic.plans.common import write_clean_points


def test_only_columns_that_cleaning_reads_are_stored(spark, tmp_path):
    arrived = datetime(2019, 9, 24, 9)
    rows = [("a", "train", i, f"9-00-{i:02}-000001", None if i % 2 else i, 17.4, 78.3, 491.0, arrived) for i in range(10)]
    spark.createDataFrame(rows, "source string, split string, line_no long, timestamp string, image_idx long, latitude double, "
                                "longitude double, altitude double, arrived_at timestamp_ntz").write.parquet(f"{tmp_path}/traffic_frames.parquet")
    write_clean_points(spark, str(tmp_path), "train", f"{tmp_path}/out")
    stored = spark.read.parquet(f"{tmp_path}/out/typed")
    assert set(stored.columns) == {"source", "split", "line_no", "ts", "image_idx", "latitude", "longitude", "altitude"}
    points = spark.read.parquet(f"{tmp_path}/out/points").orderBy("row_id").collect()
    assert [(p.row_id, p.line_no, p.image_idx) for p in points] == [(i, i, i - i % 2) for i in range(10)]
    nulls = spark.read.parquet(f"{tmp_path}/out/null_report")
    assert {r["stage"] for r in nulls.collect()} == {"before", "after"}
