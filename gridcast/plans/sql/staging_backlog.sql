-- Rows not yet loaded (processed false or null), per observation date.
SELECT base_date,
  count(*) AS waiting_rows,
  count(*) FILTER (WHERE processed IS NULL) AS null_flag_rows,
  min(load_timestamp) AS oldest_load,
  max(load_timestamp) AS newest_load,
  count(DISTINCT (nx, ny)) AS cells
FROM staging_weather
WHERE processed IS DISTINCT FROM TRUE
GROUP BY base_date
