-- Per location and day: temperature range and mean, rainfall, strongest wind, rain and observed hours.
SELECT f.location_id, d.base_date, max(l.city) AS city,
  min(f.measurement_value) FILTER (WHERE k.category_code = 'T1H') AS min_t1h,
  max(f.measurement_value) FILTER (WHERE k.category_code = 'T1H') AS max_t1h,
  avg(CAST(f.measurement_value AS DOUBLE)) FILTER (WHERE k.category_code = 'T1H') AS avg_t1h,
  CAST(sum(f.measurement_value) FILTER (WHERE k.category_code = 'RN1') AS DECIMAL(20,2)) AS rain_mm,
  max(f.measurement_value) FILTER (WHERE k.category_code = 'WSD') AS max_wsd,
  count(DISTINCT t.hour) FILTER (WHERE k.category_code = 'PTY' AND f.measurement_value >= 1) AS precip_hours,
  count(DISTINCT t.hour) AS hours_observed
FROM fact_weather_measurement f
LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_time t USING (time_id)
LEFT JOIN dim_location l USING (location_id) LEFT JOIN dim_category k USING (category_id)
GROUP BY f.location_id, d.base_date
