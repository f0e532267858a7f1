-- One observation per natural key among candidate rows; the lowest (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id) wins.
WITH cats AS (
  SELECT category_code FROM dim_category WHERE is_current GROUP BY category_code
), p AS (
  SELECT staging_id, base_date, nx, ny, load_timestamp,
    CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS base_time,
    coalesce(raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
             AND NOT regexp_matches(raw_json, ',\s*[\]}]'), FALSE) AS ok,
    raw_json
  FROM staging_weather
), c AS (
  SELECT p.*, json_extract_string(raw_json, '$.category') AS category_code,
    try_cast(trim(json_extract_string(raw_json, '$.obsrValue')) AS DECIMAL(10,2)) AS measurement_value
  FROM p WHERE ok AND base_date IS NOT NULL
), cand AS (
  SELECT c.* FROM c JOIN cats USING (category_code) WHERE measurement_value IS NOT NULL
)
SELECT base_date, base_time, nx, ny, category_code,
  arg_min(measurement_value, (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id)) AS measurement_value,
  arg_min(staging_id, (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id)) AS staging_id,
  count(*) AS copies
FROM cand
GROUP BY base_date, base_time, nx, ny, category_code
