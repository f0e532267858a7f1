-- Each category text in staging and how it resolves against current codes.
WITH cats AS (
  SELECT category_code, max(category_id) AS category_id
  FROM dim_category WHERE is_current GROUP BY category_code
), t AS (
  SELECT CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
                   AND NOT regexp_matches(raw_json, ',\s*[\]}]')
              THEN json_extract_string(raw_json, '$.category') END AS category
  FROM staging_weather
)
SELECT t.category, count(*) AS rows, max(c.category_id) AS category_id, max(c.category_id) IS NOT NULL AS known
FROM t LEFT JOIN cats c ON t.category = c.category_code
GROUP BY t.category
