"""DuckDB statements that state what the shared cleaned tables contain.

Each job module builds its own reference query from these common table expressions; the
test suite runs them in DuckDB over the same Parquet tables (registered as views under
their table names) and compares the rows with the Spark job's result.
"""

# Typed traffic frames: one row per (source, line_no), latest arrival wins, time parsed.
TYPED_FRAMES_CTE = r"""
typed_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source, line_no
                                     ORDER BY arrived_at DESC, "timestamp" DESC NULLS LAST) AS rn
        FROM traffic_frames) WHERE rn = 1
),
typed_trim AS (
    SELECT *, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS t FROM typed_latest
),
typed AS (
    SELECT source, split, line_no,
           CASE WHEN regexp_matches(t, '^(\d{1,2})-([0-5]\d)-([0-5]\d)-(\d{3}|\d{6})$')
                     AND TRY_CAST(regexp_extract(t, '^(\d{1,2})-', 1) AS INTEGER) <= 23
                THEN CAST('1900-01-01 ' || lpad(regexp_extract(t, '^(\d{1,2})-', 1), 2, '0') || ':'
                          || regexp_extract(t, '^\d{1,2}-(\d{2})-', 1) || ':'
                          || regexp_extract(t, '^\d{1,2}-\d{2}-(\d{2})-', 1) || '.'
                          || rpad(regexp_extract(t, '-(\d+)$', 1), 6, '0') AS TIMESTAMP) END AS ts,
           image_idx, latitude, longitude, altitude, arrived_at, "timestamp" AS raw_timestamp
    FROM typed_trim
)"""

# Clean points of one split: global forward fill in (ts, source, line_no) order, first of
# equal points kept, gap-free row ids. Format with split.
CLEAN_POINTS_CTE = TYPED_FRAMES_CTE + r""",
clean_rows AS (
    SELECT source, line_no, ts, image_idx, latitude, longitude, altitude
    FROM typed WHERE split = '{split}' AND ts IS NOT NULL
),
clean_filled AS (
    SELECT source, line_no, ts,
           last_value(image_idx IGNORE NULLS) OVER w AS image_idx,
           last_value(latitude IGNORE NULLS) OVER w AS latitude,
           last_value(longitude IGNORE NULLS) OVER w AS longitude,
           last_value(altitude IGNORE NULLS) OVER w AS altitude
    FROM clean_rows
    WINDOW w AS (ORDER BY ts, source, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean_kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ts, image_idx, latitude, longitude, altitude
                                     ORDER BY source, line_no) AS rn
        FROM clean_filled) WHERE rn = 1
),
clean AS (
    SELECT row_number() OVER (ORDER BY ts, source, line_no) - 1 AS row_id,
           source, line_no, ts, image_idx, latitude, longitude, altitude
    FROM clean_kept
)"""

# Clean readings: names normalised, time parsed, NaN as null, exact repeats once.
CLEAN_READINGS_CTE = r"""
readings_norm AS (
    SELECT regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS location,
           CASE lower(regexp_replace(indicator, '\s+', '', 'g'))
                WHEN 'pm2.5' THEN 'PM2.5' WHEN 'no2' THEN 'NO2' WHEN 'ozone' THEN 'Ozone'
                WHEN 'co' THEN 'CO' WHEN 'so2' THEN 'SO2' END AS indicator,
           CASE WHEN regexp_matches(regexp_replace("date", '^\s+|\s+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$')
                     AND regexp_matches(regexp_replace("time", '^\s+|\s+$', '', 'g'), '^\d{1,2}:\d{1,2}$')
                THEN TRY_CAST(strptime(regexp_replace("date", '^\s+|\s+$', '', 'g') || ' '
                                       || regexp_replace("time", '^\s+|\s+$', '', 'g'), '%d/%m/%Y %H:%M')
                              AS TIMESTAMP) END AS ts,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           latitude, longitude
    FROM air_readings
),
readings AS (
    SELECT DISTINCT location, ts, indicator, value, latitude, longitude
    FROM readings_norm WHERE indicator IS NOT NULL AND ts IS NOT NULL
)"""


def with_ctes(*ctes: str, query: str) -> str:
    """A statement from common table expressions (``name AS (...)`` texts) and a final query."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + query


def clean_points_cte(split: str = "train") -> str:
    return CLEAN_POINTS_CTE.replace("{split}", split)


# Hourly aggregates over the clean points and clean readings.
TRAFFIC_HOURLY_CTE = """th AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS traffic_count FROM clean GROUP BY 1)"""
READINGS_HOURLY_CTE = """rh AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, indicator, avg(value) AS mean_value,
                count(*) AS readings FROM readings GROUP BY 1, 2)"""


def pearson_sql(y: str, x: str) -> str:
    """Pearson r that is null below two pairs or at zero variance."""
    return (f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 AND var_pop({y}) > 0 "
            f"THEN greatest(-1.0, least(1.0, corr({y}, {x}))) END")


def day_filter_sql(col: str, day: str) -> str:
    return f"{col} >= CAST(DATE '{day}' AS TIMESTAMP) AND {col} < CAST(DATE '{day}' + INTERVAL 1 DAY AS TIMESTAMP)"


def utm_sql(lat: str, lon: str, zone: int = 44) -> tuple[str, str]:
    """DuckDB expressions for UTM x and y (same Krüger series as the Spark projection)."""
    import math

    from ..functions import geo

    phi = f"radians({lat})"
    dlam = f"(radians({lon}) - {math.radians(geo.central_meridian(zone))!r})"
    t = f"sinh(atanh(sin({phi})) - {geo._E!r} * atanh({geo._E!r} * sin({phi})))"
    xi = f"atan2({t}, cos({dlam}))"
    eta = f"atanh(sin({dlam}) / sqrt(1.0 + ({t}) * ({t})))"
    xs = eta
    ys = xi
    for j, a in enumerate(geo._ALPHA, start=1):
        xs += f" + {a!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})"
        ys += f" + {a!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})"
    return (f"({geo.UTM_FALSE_EASTING!r} + {geo._KA!r} * ({xs}))",
            f"({geo.UTM_FALSE_NORTHING!r} + {geo._KA!r} * ({ys}))")
