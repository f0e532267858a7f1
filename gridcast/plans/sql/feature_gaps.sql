-- Runs of whole hours missing from each city's stored feature series.
WITH h AS (
  SELECT DISTINCT city, date_trunc('hour', timestamp) AS h FROM feature_delays
), n AS (
  SELECT city, h, lead(h) OVER (PARTITION BY city ORDER BY h) AS nxt FROM h
)
SELECT city, h + INTERVAL '1 hour' AS gap_start, CAST(datediff('hour', h, nxt) - 1 AS BIGINT) AS gap_hours
FROM n WHERE datediff('hour', h, nxt) > 1
