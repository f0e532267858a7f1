-- Facts a reload of every staging date inserts, whatever the processed flag.
WITH cats AS (
  SELECT category_code, max(category_id) AS category_id FROM dim_category WHERE is_current GROUP BY category_code
), batch AS (
  SELECT * FROM staging_weather WHERE TRUE
), p AS (
  SELECT staging_id, base_date, nx, ny, load_timestamp,
    CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS base_time,
    coalesce(raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
             AND NOT regexp_matches(raw_json, ',\s*[\]}]'), FALSE) AS ok,
    raw_json
  FROM batch
), c AS (
  SELECT p.*, json_extract_string(raw_json, '$.category') AS category_code,
    try_cast(trim(json_extract_string(raw_json, '$.obsrValue')) AS DECIMAL(10,2)) AS measurement_value
  FROM p WHERE ok AND base_date IS NOT NULL
), cand AS (
  SELECT c.* FROM c JOIN cats USING (category_code) WHERE measurement_value IS NOT NULL
), winners AS (
  SELECT base_date, base_time, nx, ny, category_code,
    arg_min(measurement_value, (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id)) AS measurement_value,
    arg_min(staging_id, (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id)) AS staging_id
  FROM cand GROUP BY base_date, base_time, nx, ny, category_code
), stored AS (
  SELECT d.base_date, t.base_time, l.nx, l.ny, k.category_code
  FROM fact_weather_measurement f
  JOIN dim_date d USING (date_id) JOIN dim_time t USING (time_id)
  JOIN dim_location l USING (location_id) JOIN dim_category k USING (category_id)
), absent AS (
  SELECT w.* FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.base_date = w.base_date AND s.base_time = w.base_time
                    AND s.nx = w.nx AND s.ny = w.ny AND s.category_code = w.category_code)
), new_dates AS (
  SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY base_date) AS date_id, base_date
  FROM (SELECT DISTINCT base_date FROM batch WHERE base_date IS NOT NULL
        AND base_date NOT IN (SELECT base_date FROM dim_date WHERE base_date IS NOT NULL))
), dates AS (
  SELECT base_date, max(date_id) AS date_id
  FROM (SELECT date_id, base_date FROM dim_date UNION ALL SELECT date_id, base_date FROM new_dates) GROUP BY base_date
), new_times AS (
  SELECT (SELECT coalesce(max(time_id), 0) FROM dim_time) + row_number() OVER (ORDER BY base_time) AS time_id, base_time
  FROM (SELECT DISTINCT CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS base_time FROM batch)
  WHERE regexp_full_match(base_time, '[0-9]{4}')
    AND CAST(substr(base_time, 1, 2) AS INTEGER) < 24 AND CAST(substr(base_time, 3, 2) AS INTEGER) < 60
    AND base_time NOT IN (SELECT base_time FROM dim_time WHERE base_time IS NOT NULL)
), times AS (
  SELECT base_time, max(time_id) AS time_id
  FROM (SELECT time_id, base_time FROM dim_time UNION ALL SELECT time_id, base_time FROM new_times) GROUP BY base_time
), new_locs AS (
  SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY nx, ny) AS location_id, nx, ny
  FROM (SELECT DISTINCT nx, ny FROM batch b WHERE nx IS NOT NULL AND ny IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.nx = b.nx AND d.ny = b.ny))
), locs AS (
  SELECT nx, ny, arg_max(location_id, (effective_date, location_id)) AS location_id
  FROM (SELECT location_id, nx, ny, effective_date FROM dim_location WHERE is_current
        UNION ALL SELECT location_id, nx, ny, DATE '9999-12-31' FROM new_locs)
  GROUP BY nx, ny
), resolved AS (
  SELECT a.*, d.date_id, t.time_id, l.location_id, k.category_id
  FROM absent a
  LEFT JOIN dates d ON d.base_date = a.base_date
  LEFT JOIN times t ON t.base_time = a.base_time
  LEFT JOIN locs l ON l.nx = a.nx AND l.ny = a.ny
  LEFT JOIN cats k ON k.category_code = a.category_code
)
SELECT base_date, base_time, nx, ny, category_code, measurement_value, staging_id FROM resolved
WHERE date_id IS NOT NULL AND time_id IS NOT NULL AND location_id IS NOT NULL AND category_id IS NOT NULL
