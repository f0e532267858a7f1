-- Per location and day: observed hours, hours with all eight measures, missing hours and facts.
WITH s AS (
  SELECT f.location_id, d.base_date, t.hour, k.category_code
  FROM fact_weather_measurement f
  LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_time t USING (time_id)
  LEFT JOIN dim_category k USING (category_id)
), h AS (
  SELECT location_id, base_date, hour, count(*) AS facts,
    count(DISTINCT category_code) FILTER (WHERE category_code IN ('PTY', 'REH', 'RN1', 'T1H', 'UUU', 'VEC', 'VVV', 'WSD')) AS codes
  FROM s GROUP BY location_id, base_date, hour
)
SELECT location_id, base_date,
  count(hour) AS hours_observed,
  count(*) FILTER (WHERE hour IS NOT NULL AND codes = 8) AS complete_hours,
  24 - count(hour) AS missing_hours,
  sum(facts) AS facts
FROM h GROUP BY location_id, base_date
