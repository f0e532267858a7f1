-- Staged items whose numeric nx/ny differ from the row's cell.
WITH j AS (
  SELECT staging_id, nx, ny,
    CASE WHEN json_type(raw_json, '$.nx') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(raw_json, '$.nx') AS INTEGER) END AS item_nx,
    CASE WHEN json_type(raw_json, '$.ny') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(raw_json, '$.ny') AS INTEGER) END AS item_ny
  FROM staging_weather
  WHERE json_valid(raw_json) AND NOT regexp_matches(raw_json, ',\s*[\]}]')
)
SELECT staging_id, nx, ny, item_nx, item_ny
FROM j
WHERE item_nx IS NOT NULL AND item_ny IS NOT NULL
  AND (item_nx IS DISTINCT FROM nx OR item_ny IS DISTINCT FROM ny)
