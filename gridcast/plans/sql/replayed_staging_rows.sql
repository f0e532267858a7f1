-- Staging rows landed more than once with identical text, date, time and cell.
SELECT raw_json, base_date, base_time, nx, ny,
  count(*) AS copies,
  min(staging_id) AS first_staging_id,
  max(staging_id) AS last_staging_id,
  min(load_timestamp) AS first_load,
  max(load_timestamp) AS last_load,
  count(*) FILTER (WHERE processed) AS processed_rows
FROM staging_weather
GROUP BY raw_json, base_date, base_time, nx, ny
HAVING count(*) >= 2
