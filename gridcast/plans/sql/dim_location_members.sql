-- Cells of the unprocessed batch with no location row at all, as UNKNOWN members.
WITH batch AS (
  SELECT nx, ny, min(base_date) AS effective_date
  FROM staging_weather WHERE processed = FALSE AND nx IS NOT NULL AND ny IS NOT NULL
  GROUP BY nx, ny
), fresh AS (
  SELECT b.* FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.nx = b.nx AND d.ny = b.ny)
), top AS (SELECT coalesce(max(location_id), 0) AS top FROM dim_location)
SELECT top.top + row_number() OVER (ORDER BY f.nx, f.ny) AS location_id, f.nx, f.ny,
  'UNKNOWN' AS admin_district_code, 'UNKNOWN' AS city, 'UNKNOWN' AS sub_address,
  f.effective_date, CAST(NULL AS DATE) AS expiration_date, TRUE AS is_current
FROM fresh f, top
