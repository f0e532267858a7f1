-- Not-null, primary-key, foreign-key and non-empty violations, one row per table and check.
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'staging_weather' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE staging_id IS NULL) AS violations FROM staging_weather
  UNION ALL SELECT 'staging_weather', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM staging_weather WHERE staging_id IS NOT NULL GROUP BY staging_id)
  UNION ALL SELECT 'staging_weather', 'not_null', count(*) FILTER (WHERE raw_json IS NULL) FROM staging_weather
  UNION ALL SELECT 'staging_weather', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM staging_weather
  UNION ALL SELECT 'dim_date' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM dim_date
  UNION ALL SELECT 'dim_date', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id)
  UNION ALL SELECT 'dim_date', 'not_null', count(*) FILTER (WHERE base_date IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_date', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM dim_date
  UNION ALL SELECT 'dim_time' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE time_id IS NULL) AS violations FROM dim_time
  UNION ALL SELECT 'dim_time', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_time WHERE time_id IS NOT NULL GROUP BY time_id)
  UNION ALL SELECT 'dim_time', 'not_null', count(*) FILTER (WHERE base_time IS NULL) FROM dim_time
  UNION ALL SELECT 'dim_time', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM dim_time
  UNION ALL SELECT 'dim_location' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE location_id IS NULL) AS violations FROM dim_location
  UNION ALL SELECT 'dim_location', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_location WHERE location_id IS NOT NULL GROUP BY location_id)
  UNION ALL SELECT 'dim_location', 'not_null', count(*) FILTER (WHERE nx IS NULL OR ny IS NULL OR effective_date IS NULL OR is_current IS NULL) FROM dim_location
  UNION ALL SELECT 'dim_location', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM dim_location
  UNION ALL SELECT 'dim_category' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM dim_category
  UNION ALL SELECT 'dim_category', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM dim_category WHERE category_id IS NOT NULL GROUP BY category_id)
  UNION ALL SELECT 'dim_category', 'not_null', count(*) FILTER (WHERE category_code IS NULL OR effective_date IS NULL OR is_current IS NULL) FROM dim_category
  UNION ALL SELECT 'dim_category', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM dim_category
  UNION ALL SELECT 'fact_weather_measurement' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE date_id IS NULL OR time_id IS NULL OR location_id IS NULL OR category_id IS NULL) AS violations FROM fact_weather_measurement
  UNION ALL SELECT 'fact_weather_measurement', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM fact_weather_measurement WHERE date_id IS NOT NULL AND time_id IS NOT NULL AND location_id IS NOT NULL AND category_id IS NOT NULL GROUP BY date_id, time_id, location_id, category_id)
  UNION ALL SELECT 'fact_weather_measurement', 'not_null', count(*) FILTER (WHERE measurement_value IS NULL) FROM fact_weather_measurement
  UNION ALL SELECT 'fact_weather_measurement', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM fact_weather_measurement
  UNION ALL SELECT 'fact_weather_measurement', 'fk_date', count(*) FROM fact_weather_measurement f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
  UNION ALL SELECT 'fact_weather_measurement', 'fk_time', count(*) FROM fact_weather_measurement f WHERE NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.time_id = f.time_id)
  UNION ALL SELECT 'fact_weather_measurement', 'fk_location', count(*) FROM fact_weather_measurement f WHERE NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.location_id = f.location_id)
  UNION ALL SELECT 'fact_weather_measurement', 'fk_category', count(*) FROM fact_weather_measurement f WHERE NOT EXISTS (SELECT 1 FROM dim_category d WHERE d.category_id = f.category_id)
  UNION ALL SELECT 'feature_delays' AS table_name, 'pk_null' AS check_name, count(*) FILTER (WHERE timestamp IS NULL OR city IS NULL) AS violations FROM feature_delays
  UNION ALL SELECT 'feature_delays', 'pk_duplicate', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM feature_delays WHERE timestamp IS NOT NULL AND city IS NOT NULL GROUP BY timestamp, city)
  UNION ALL SELECT 'feature_delays', 'not_null', count(*) FILTER (WHERE timestamp IS NULL OR city IS NULL) FROM feature_delays
  UNION ALL SELECT 'feature_delays', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM feature_delays
)
