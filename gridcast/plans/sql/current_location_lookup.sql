-- Every staged cell with its current location row, or UNKNOWN attributes.
WITH cells AS (
  SELECT nx, ny, count(*) AS rows FROM staging_weather GROUP BY nx, ny
), cur AS (
  SELECT nx, ny,
    arg_max(location_id, (effective_date, location_id)) AS location_id,
    arg_max(admin_district_code, (effective_date, location_id)) AS admin_district_code,
    arg_max(city, (effective_date, location_id)) AS city,
    arg_max(sub_address, (effective_date, location_id)) AS sub_address
  FROM dim_location WHERE is_current GROUP BY nx, ny
)
SELECT c.nx, c.ny, cur.location_id,
  CASE WHEN cur.location_id IS NULL THEN 'UNKNOWN' ELSE cur.admin_district_code END AS admin_district_code,
  CASE WHEN cur.location_id IS NULL THEN 'UNKNOWN' ELSE cur.city END AS city,
  CASE WHEN cur.location_id IS NULL THEN 'UNKNOWN' ELSE cur.sub_address END AS sub_address,
  c.rows
FROM cells c LEFT JOIN cur ON c.nx IS NOT DISTINCT FROM cur.nx AND c.ny IS NOT DISTINCT FROM cur.ny
