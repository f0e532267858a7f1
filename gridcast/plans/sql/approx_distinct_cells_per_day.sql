-- Distinct reporting cells and rows per observation day.
SELECT base_date, count(*) AS rows, count(DISTINCT (nx, ny)) AS cells_estimate
FROM staging_weather
WHERE base_date IS NOT NULL
GROUP BY base_date
