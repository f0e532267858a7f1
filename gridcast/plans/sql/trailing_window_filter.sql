-- Facts observed in the three local hours ending at the latest observed hour, with their city.
WITH s AS (
  SELECT f.date_id, f.time_id, f.location_id, f.category_id, l.city, d.base_date,
    CASE WHEN length(t.base_time) >= 4 THEN t.base_time ELSE lpad(t.base_time, 4, '0') END AS pt
  FROM fact_weather_measurement f
  LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_time t USING (time_id)
  LEFT JOIN dim_location l USING (location_id)
), r AS (
  SELECT date_id, time_id, location_id, category_id, city,
    CAST(base_date AS TIMESTAMP) + to_hours(CAST(substr(pt, 1, 2) AS INTEGER)) + to_minutes(CAST(substr(pt, 3, 2) AS INTEGER)) AS timestamp
  FROM s
  WHERE base_date IS NOT NULL AND regexp_full_match(pt, '[0-9]{4}')
    AND CAST(substr(pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(pt, 3, 2) AS INTEGER) < 60
), latest AS (SELECT max(date_trunc('hour', timestamp)) AS h FROM r)
SELECT date_id, time_id, location_id, category_id, timestamp, city
FROM r, latest
WHERE timestamp >= latest.h - INTERVAL '2 hours' AND timestamp <= latest.h
