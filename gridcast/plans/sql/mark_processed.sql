-- Processed flags after one star load: exactly-false rows become true, others keep their flag.
SELECT staging_id, CASE WHEN processed = FALSE THEN TRUE ELSE processed END AS processed
FROM staging_weather
