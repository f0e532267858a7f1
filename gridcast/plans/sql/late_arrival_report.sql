-- Landing delay per cell and day, with a three-hour lateness limit.
WITH t AS (
  SELECT nx, ny, base_date, load_timestamp,
    CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS pt
  FROM staging_weather
), d AS (
  SELECT nx, ny, base_date,
    epoch_us(load_timestamp) - epoch_us(CAST(base_date AS TIMESTAMP) + to_hours(CAST(substr(pt, 1, 2) AS INTEGER))
      + to_minutes(CAST(substr(pt, 3, 2) AS INTEGER))) AS delay_us
  FROM t
  WHERE base_date IS NOT NULL AND regexp_full_match(pt, '[0-9]{4}')
    AND CAST(substr(pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(pt, 3, 2) AS INTEGER) < 60
)
SELECT nx, ny, base_date,
  count(*) AS rows,
  count(*) FILTER (WHERE delay_us / 3.6e9 > 3.0) AS late_rows,
  count(*) FILTER (WHERE delay_us < 0) AS early_rows,
  max(delay_us / 3.6e9) AS max_delay_hours_seen
FROM d
GROUP BY nx, ny, base_date
