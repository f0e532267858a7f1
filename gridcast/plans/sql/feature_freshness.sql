-- Per city: latest observed hour in the star, latest stored feature row, and the lag in hours.
WITH s AS (
  SELECT l.city, d.base_date,
    CASE WHEN length(t.base_time) >= 4 THEN t.base_time ELSE lpad(t.base_time, 4, '0') END AS pt
  FROM fact_weather_measurement f
  LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_time t USING (time_id)
  LEFT JOIN dim_location l USING (location_id)
), obs AS (
  SELECT city, max(date_trunc('hour', CAST(base_date AS TIMESTAMP) + to_hours(CAST(substr(pt, 1, 2) AS INTEGER))
                       + to_minutes(CAST(substr(pt, 3, 2) AS INTEGER)))) AS latest_observation
  FROM s
  WHERE city IS NOT NULL AND base_date IS NOT NULL AND regexp_full_match(pt, '[0-9]{4}')
    AND CAST(substr(pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(pt, 3, 2) AS INTEGER) < 60
  GROUP BY city
), feat AS (
  SELECT city, max(timestamp) AS latest_feature FROM feature_delays GROUP BY city
)
SELECT coalesce(obs.city, feat.city) AS city, latest_observation, latest_feature,
  datediff('hour', latest_feature, latest_observation) AS lag_hours
FROM obs FULL JOIN feat ON obs.city = feat.city
