-- New valid HHmm members of the unprocessed batch, ids after the largest stored id.
WITH batch AS (
  SELECT DISTINCT CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS base_time
  FROM staging_weather WHERE processed = FALSE
), valid AS (
  SELECT base_time FROM batch
  WHERE regexp_full_match(base_time, '[0-9]{4}')
    AND CAST(substr(base_time, 1, 2) AS INTEGER) < 24 AND CAST(substr(base_time, 3, 2) AS INTEGER) < 60
    AND base_time NOT IN (SELECT base_time FROM dim_time WHERE base_time IS NOT NULL)
), top AS (SELECT coalesce(max(time_id), 0) AS top FROM dim_time)
SELECT top.top + row_number() OVER (ORDER BY v.base_time) AS time_id, v.base_time,
  CAST(substr(v.base_time, 1, 2) AS SMALLINT) AS hour
FROM valid v, top
