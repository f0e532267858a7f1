-- Cells with more than one location row, and how the versions differ.
SELECT nx, ny,
  count(*) AS versions,
  count(*) FILTER (WHERE is_current) AS current_rows,
  max(location_id) FILTER (WHERE is_current) AS current_location_id,
  list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities,
  min(effective_date) AS first_effective,
  max(effective_date) AS last_effective
FROM dim_location
GROUP BY nx, ny
HAVING count(*) >= 2
