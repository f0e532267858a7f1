-- Staging rows whose processed flag is exactly false, unchanged.
SELECT staging_id, raw_json, base_date, base_time, nx, ny, load_timestamp, processed
FROM staging_weather
WHERE processed = FALSE
