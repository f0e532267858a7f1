-- One wide row per cell and hour from deduplicated staging: each code's value at its earliest time in the hour.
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
), dedup AS (
  SELECT base_date, base_time, nx, ny, category_code,
    arg_min(measurement_value, (load_timestamp IS NULL, coalesce(load_timestamp, TIMESTAMP '0001-01-01'), staging_id)) AS measurement_value
  FROM cand GROUP BY base_date, base_time, nx, ny, category_code
), timed AS (
  SELECT *, CAST(base_date AS TIMESTAMP) + to_hours(CAST(substr(base_time, 1, 2) AS INTEGER))
              + to_minutes(CAST(substr(base_time, 3, 2) AS INTEGER)) AS obs_time
  FROM dedup
  WHERE regexp_full_match(base_time, '[0-9]{4}')
    AND CAST(substr(base_time, 1, 2) AS INTEGER) < 24 AND CAST(substr(base_time, 3, 2) AS INTEGER) < 60
)
SELECT nx, ny, date_trunc('hour', obs_time) AS hour_start,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'PTY') AS pty,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'REH') AS reh,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'RN1') AS rn1,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'T1H') AS t1h,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'UUU') AS uuu,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'VEC') AS vec,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'VVV') AS vvv,
  arg_min(measurement_value, obs_time) FILTER (WHERE category_code = 'WSD') AS wsd
FROM timed
GROUP BY nx, ny, date_trunc('hour', obs_time)
