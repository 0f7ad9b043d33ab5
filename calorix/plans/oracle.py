"""Independent SQL (DuckDB dialect) that states some job results without Spark.

Each statement reads the stored tables registered as views under their own
names and returns the same columns as the job of the same name.
"""

#: Totals per sensor over distinct window results.
SENSOR_TOTALS_SQL = """
SELECT id, SUM(num_anomaly)::BIGINT AS tot_anom, COUNT(*)::BIGINT AS windows,
       COUNT(*) FILTER (WHERE anomaly)::BIGINT AS flagged
FROM (SELECT DISTINCT * FROM window_flags) GROUP BY id
"""

#: Distinct window results.
CLEAN_WINDOW_RESULTS_SQL = "SELECT DISTINCT * FROM window_flags"

#: Flag recomputed from the count.
ANOMALY_FLAG_SQL = """
SELECT id, start_ts, end_ts, num_anomaly, num_anomaly >= 2 AS flag FROM (SELECT DISTINCT * FROM window_flags)
"""

#: Marker colour per distinct window result.
STATUS_COLOR_SQL = """
SELECT id, start_ts, end_ts, anomaly,
       CASE WHEN anomaly THEN 'rgb(222,0,0)' ELSE 'rgb(0,222,0)' END AS color
FROM (SELECT DISTINCT * FROM window_flags)
"""

#: Buckets written twice with different means.
SPLIT_SECOND_CONFLICTS_SQL = """
SELECT id, start_ts, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT downsample_avg)::BIGINT AS distinct_means,
       MIN(downsample_avg) AS min_avg, MAX(downsample_avg) AS max_avg
FROM second_means GROUP BY id, start_ts HAVING COUNT(DISTINCT downsample_avg) >= 2
"""

#: One UTC day of the per-second table.
HISTORY_DAY_SLICE_SQL = """
SELECT * FROM second_means
WHERE start_ts >= TIMESTAMPTZ '2024-03-02 00:00:00+00' AND start_ts < TIMESTAMPTZ '2024-03-03 00:00:00+00'
"""

#: Distinct position rows.
LOAD_SENSOR_SITES_SQL = "SELECT DISTINCT * FROM sensor_sites"

#: Span and size of sensor-day series.
SENSOR_DAY_SPANS_SQL = """
WITH p AS (SELECT DISTINCT id, start_ts, downsample_avg FROM second_means WHERE downsample_avg IS NOT NULL)
SELECT id, CAST(timezone('UTC', start_ts) AS DATE) AS day, MIN(start_ts) AS start_ts, MAX(start_ts) AS end_ts,
       COUNT(*)::BIGINT AS n,
       (epoch(MAX(start_ts)) - epoch(MIN(start_ts)))::BIGINT + 1 AS seconds
FROM p GROUP BY id, CAST(timezone('UTC', start_ts) AS DATE)
"""

#: Positions of window results worst first, equal keys sharing the lowest position.
RANK_BY_ANOMALIES_SQL = """
SELECT RANK() OVER (ORDER BY num_anomaly DESC, id, start_ts, end_ts)::BIGINT AS pos,
       id, start_ts, end_ts, num_anomaly, anomaly
FROM (SELECT DISTINCT * FROM window_flags)
"""

#: Positions of per-second means by bucket start, sensor and mean (nulls first).
ORDER_BY_TIME_SQL = """
SELECT RANK() OVER (ORDER BY start_ts, id, downsample_avg NULLS FIRST)::BIGINT AS pos, id, start_ts, downsample_avg
FROM second_means
"""

#: Points of the sensor-day series.
_POINTS = """
WITH p AS (
  SELECT id, CAST(timezone('UTC', start_ts) AS DATE) AS day, start_ts, downsample_avg AS x
  FROM (SELECT DISTINCT id, start_ts, downsample_avg FROM second_means WHERE downsample_avg IS NOT NULL)
), s AS (
  SELECT *, (ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY start_ts, x) - 1)::INTEGER AS pos FROM p
)
"""

#: Classical scores within each sensor-day series.
ZSCORE_SQL = _POINTS + """
SELECT id, day, pos, start_ts, x,
       CASE WHEN MAX(x) OVER w <> MIN(x) OVER w AND STDDEV_SAMP(x) OVER w > 0
            THEN (x - AVG(x) OVER w) / STDDEV_SAMP(x) OVER w END AS z
FROM s WINDOW w AS (PARTITION BY id, day)
"""

#: Hybrid scores with exact medians.
ROBUST_ZSCORE_SQL = _POINTS + """
, m AS (SELECT id, day, MEDIAN(x) AS med FROM s GROUP BY id, day)
, d AS (SELECT s.id, s.day, MEDIAN(ABS(s.x - m.med)) AS mad FROM s JOIN m USING (id, day) GROUP BY s.id, s.day)
SELECT s.id, s.day, s.pos, s.start_ts, s.x,
       CASE WHEN d.mad <> 0 THEN (s.x - m.med) / d.mad END AS z
FROM s JOIN m USING (id, day) JOIN d USING (id, day)
"""

#: The newest 90 distinct window results.
LATEST_STATUS_SQL = """
SELECT id, start_ts, std_temp, rol_avg_read, num_anomaly, anomaly
FROM (SELECT DISTINCT * FROM window_flags)
ORDER BY start_ts DESC, num_anomaly DESC, id, end_ts LIMIT 90
"""

#: Window rows with positions; unknown sensors keep null coordinates.
ENRICH_LOCATIONS_SQL = """
SELECT w.id, w.start_ts, w.end_ts, w.num_anomaly, w.anomaly, p.lat, p.lon
FROM (SELECT DISTINCT * FROM window_flags) w
LEFT JOIN (SELECT DISTINCT sensor_id, lat, lon FROM sensor_sites) p ON w.id = p.sensor_id
"""

#: Data-quality counts per sensor-day.
SENSOR_DAY_QUALITY_SQL = """
WITH s AS (
  SELECT id, start_ts, COUNT(*) AS r, COUNT(DISTINCT downsample_avg) AS m,
         COUNT(*) FILTER (WHERE downsample_avg IS NULL) AS nn,
         COUNT(DISTINCT COALESCE(CAST(downsample_avg AS VARCHAR), 'null')) AS v
  FROM second_means GROUP BY id, start_ts
)
SELECT id, CAST(timezone('UTC', start_ts) AS DATE) AS day, SUM(r)::BIGINT AS rows, SUM(r - v)::BIGINT AS repeated_rows,
       SUM(nn)::BIGINT AS null_means, COUNT(*) FILTER (WHERE m >= 2)::BIGINT AS split_seconds,
       COALESCE((epoch(MAX(start_ts) FILTER (WHERE m >= 1)) - epoch(MIN(start_ts) FILTER (WHERE m >= 1)))::BIGINT + 1
                - COUNT(*) FILTER (WHERE m >= 1), 0)::BIGINT AS missing_seconds
FROM s GROUP BY id, CAST(timezone('UTC', start_ts) AS DATE)
"""

#: Statements whose results are computed floating-point values; they agree with
#: the Spark jobs to rounding noise, not bit for bit.
APPROXIMATE_SQL = {
    "zscore": ZSCORE_SQL,
    "robust_zscore": ROBUST_ZSCORE_SQL,
}

#: Statements whose results are integers, texts, times or copied values, equal bit for bit.
ORACLE_SQL = {
    "sensor_totals": SENSOR_TOTALS_SQL,
    "clean_window_results": CLEAN_WINDOW_RESULTS_SQL,
    "anomaly_flag": ANOMALY_FLAG_SQL,
    "status_color": STATUS_COLOR_SQL,
    "split_second_conflicts": SPLIT_SECOND_CONFLICTS_SQL,
    "history_day_slice": HISTORY_DAY_SLICE_SQL,
    "load_sensor_sites": LOAD_SENSOR_SITES_SQL,
    "sensor_day_spans": SENSOR_DAY_SPANS_SQL,
    "rank_by_anomalies": RANK_BY_ANOMALIES_SQL,
    "order_by_time": ORDER_BY_TIME_SQL,
    "latest_status": LATEST_STATUS_SQL,
    "enrich_locations": ENRICH_LOCATIONS_SQL,
    "sensor_day_quality": SENSOR_DAY_QUALITY_SQL,
}
