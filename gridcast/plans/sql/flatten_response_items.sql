-- One row per item of every usable response, fields exactly as sent.
WITH u AS (
  SELECT response_id, nx, ny, json_extract(body, '$.response.body.items.item[*]') AS items
  FROM weather_responses
  WHERE http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
    AND NOT regexp_matches(body, ',\s*[\]}]')
    AND json_type(body, '$.response.header') = 'OBJECT' AND json_type(body, '$.response.body') = 'OBJECT'
    AND json_extract_string(body, '$.response.header.resultCode') = '00' END, FALSE)
), x AS (
  SELECT response_id, nx, ny, unnest(items) AS item, unnest(generate_series(0, len(items) - 1)) AS i FROM u
)
SELECT response_id, CAST(i AS INTEGER) AS item_index, nx, ny,
  CASE WHEN json_type(item, '$.nx') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.nx') AS INTEGER) END AS item_nx,
  CASE WHEN json_type(item, '$.ny') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.ny') AS INTEGER) END AS item_ny,
  json_extract_string(item, '$.baseDate') AS base_date, json_extract_string(item, '$.baseTime') AS base_time,
  json_extract_string(item, '$.category') AS category, json_extract_string(item, '$.obsrValue') AS obsr_value
FROM x
