-- Every staging row parsed into category, local time, rounded value and reject reason.
WITH cats AS (
  SELECT category_code, max(category_id) AS category_id
  FROM dim_category WHERE is_current GROUP BY category_code
), p AS (
  SELECT staging_id, base_date,
    CASE WHEN length(base_time) >= 4 THEN base_time ELSE lpad(base_time, 4, '0') END AS pt,
    coalesce(raw_json IS NOT NULL AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
             AND NOT regexp_matches(raw_json, ',\s*[\]}]'), FALSE) AS ok,
    raw_json
  FROM staging_weather
), v AS (
  SELECT staging_id, base_date, pt, ok,
    CASE WHEN ok THEN json_extract_string(raw_json, '$.category') END AS category,
    try_cast(trim(CASE WHEN ok THEN json_extract_string(raw_json, '$.obsrValue') END) AS DECIMAL(10,2)) AS measurement_value
  FROM p
)
SELECT v.staging_id, v.category,
  CASE WHEN v.base_date IS NOT NULL AND regexp_full_match(v.pt, '[0-9]{4}')
        AND CAST(substr(v.pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(v.pt, 3, 2) AS INTEGER) < 60
       THEN CAST(v.base_date AS TIMESTAMP) + to_hours(CAST(substr(v.pt, 1, 2) AS INTEGER))
            + to_minutes(CAST(substr(v.pt, 3, 2) AS INTEGER)) END AS obs_time,
  v.measurement_value,
  CASE WHEN NOT v.ok THEN 'bad_json'
       WHEN v.base_date IS NULL THEN 'missing_date'
       WHEN c.category_id IS NULL THEN 'unknown_category'
       WHEN v.measurement_value IS NULL THEN 'bad_value' END AS reason
FROM v LEFT JOIN cats c ON v.category = c.category_code
