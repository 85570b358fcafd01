"""Jobs on uploaded reading files: validation, strict reshaping and merging into current readings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import uploads as U
from ..session import new_output_dir
from ..sources.files import sink_parquet
from ..sources.keyed import merge_keyed, read_keyed
from .common import raw
from .reference_sql import with_ctes


def upload_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report row per uploaded file: defects and whether it can be scored."""
    return U.validation_report(raw(spark, folder, "uploads"))


def upload_pivot_strict(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Wide rows per file, location and time; files with a repeated key go to the quarantine."""
    wide, rejected = U.pivot_strict(raw(spark, folder, "uploads"))
    out = out_dir or new_output_dir(spark, "upload_pivot_strict")
    sink_parquet(rejected, f"{out}/quarantine")
    return wide


#: Buckets of a merged table; a table keeps the number it was begun with. A bucket should fit into a task.
BUCKETS = 32


def merge_into(spark: SparkSession, uploads: DataFrame, target: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge uploads into the readings table kept under ``target``; returns the current rows.

    Only the buckets of locations and months that the uploads touch are rewritten. Keys with conflicting values
    stay in the table's state, where a later upload can settle them; see :func:`merge_quarantine`.
    """
    incoming, invalid = U.merge_candidates(uploads), U.invalid_rows(uploads)
    place = F.pmod(F.xxhash64("location", F.date_format("ts", "yyyy-MM")), F.lit(buckets))
    by_upload = F.pmod(F.xxhash64("upload_id"), F.lit(buckets))
    with ThreadPoolExecutor(2) as pool:
        merges = [pool.submit(merge_keyed, incoming, f"{target}/state", place, U.combine_states),
                  pool.submit(merge_keyed, invalid, f"{target}/invalid", by_upload, DataFrame.distinct)]
    for merge in merges:
        merge.result()
    return U.current_rows(read_keyed(spark, f"{target}/state", incoming.schema))


def merge_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """What merges into ``target`` have kept out of the current rows: unreadable rows, and keys whose last upload has several values."""
    keys = U.quarantined_keys(read_keyed(spark, f"{target}/state", MERGE_STATE)).withColumn("reason", F.lit("conflicting values"))
    return keys.unionByName(read_keyed(spark, f"{target}/invalid", INVALID_ROWS), allowMissingColumns=True)


MERGE_STATE = ("location string, ts timestamp_ntz, indicator string, value double, latitude double, longitude double, "
               "upload_id bigint, uploaded_at timestamp_ntz, conflict boolean")
INVALID_ROWS = ("upload_id bigint, uploaded_at timestamp_ntz, location string, date string, time string, indicator string, "
                "value double, reason string")


def merge_uploads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert every uploaded file into a current readings table by (location, ts, indicator)."""
    tgt = target or new_output_dir(spark, "merge_uploads")
    return merge_into(spark, raw(spark, folder, "uploads"), tgt)


# ---------------------------------------------------------------- reference statements (DuckDB)

UPLOADS_NORM_CTE = r"""
up AS (
    SELECT upload_id, file_name, uploaded_at,
           regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS location,
           CASE WHEN regexp_matches(regexp_replace("date", '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$')
                     AND regexp_matches(regexp_replace("time", '^\s+|\s+$', '', 'g'), '^\d{1,2}:\d{1,2}$')
                THEN TRY_CAST(strptime(regexp_replace("date", '^\s+|\s+$', '', 'g') || ' '
                                       || regexp_replace("time", '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M')
                              AS TIMESTAMP) END AS ts,
           CASE lower(regexp_replace(indicator, '\s+', '', 'g'))
                WHEN 'pm2.5' THEN 'PM2.5' WHEN 'no2' THEN 'NO2' WHEN 'ozone' THEN 'Ozone'
                WHEN 'co' THEN 'CO' WHEN 'so2' THEN 'SO2' END AS indicator,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           value IS NULL OR isnan(value) AS null_value,
           CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$')
                THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
           CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)$')
                THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
    FROM uploads
),
upv AS (SELECT * FROM up WHERE ts IS NOT NULL AND indicator IS NOT NULL)"""

UPLOAD_VALIDATION_REPORT_SQL = with_ctes(
    UPLOADS_NORM_CTE,
    """dk AS (SELECT upload_id, count(*) AS duplicate_keys FROM (
                SELECT upload_id, location, ts, indicator FROM upv GROUP BY ALL HAVING count(*) > 1)
              GROUP BY 1)""",
    """rep AS (SELECT upload_id, max(file_name) AS file_name, count(*) AS "rows",
                      count(*) FILTER (WHERE ts IS NULL) AS bad_time,
                      count(*) FILTER (WHERE indicator IS NULL) AS bad_indicator,
                      count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS bad_coords,
                      count(*) FILTER (WHERE null_value) AS null_values FROM up GROUP BY 1)""",
    query="""SELECT rep.*, coalesce(dk.duplicate_keys, 0) AS duplicate_keys,
                    bad_time = 0 AND bad_indicator = 0 AND coalesce(dk.duplicate_keys, 0) = 0 AS ok
             FROM rep LEFT JOIN dk USING (upload_id)""")

UPLOAD_PIVOT_STRICT_SQL = with_ctes(
    UPLOADS_NORM_CTE,
    """bad AS (SELECT DISTINCT upload_id FROM upv GROUP BY upload_id, location, ts, indicator HAVING count(*) > 1)""",
    query="""SELECT upload_id, location, ts,
                    max(value) FILTER (WHERE indicator = 'PM2.5') AS pm25,
                    max(value) FILTER (WHERE indicator = 'NO2') AS no2,
                    max(value) FILTER (WHERE indicator = 'Ozone') AS ozone,
                    max(value) FILTER (WHERE indicator = 'CO') AS co,
                    max(value) FILTER (WHERE indicator = 'SO2') AS so2,
                    arg_min_null(latitude, indicator) AS latitude, arg_min_null(longitude, indicator) AS longitude
             FROM upv WHERE upload_id NOT IN (SELECT upload_id FROM bad)
             GROUP BY 1, 2, 3""")

MERGE_UPLOADS_SQL = with_ctes(
    UPLOADS_NORM_CTE,
    """win AS (SELECT location, ts, indicator, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
               FROM upv GROUP BY 1, 2, 3)""",
    """wrows AS (SELECT u.* FROM upv u JOIN win w USING (location, ts, indicator, upload_id))""",
    query="""SELECT location, ts, indicator, any_value(value) AS value, max(latitude) AS latitude,
                    max(longitude) AS longitude, upload_id, max(uploaded_at) AS uploaded_at
             FROM wrows GROUP BY location, ts, indicator, upload_id
             HAVING count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) = 1""")
