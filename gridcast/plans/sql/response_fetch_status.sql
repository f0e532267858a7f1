-- Every landed fetch classified by outcome, with its item count when the body parses.
WITH r AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND NOT regexp_matches(body, ',\s*[\]}]')
             AND json_type(body, '$.response.header') = 'OBJECT'
             AND json_type(body, '$.response.body') = 'OBJECT' END, FALSE) AS parsed
  FROM weather_responses
), c AS (
  SELECT *,
    CASE WHEN parsed THEN json_extract_string(body, '$.response.header.resultCode') END AS code,
    CASE WHEN parsed THEN json_array_length(json_extract(body, '$.response.body.items.item')) END AS n
  FROM r
)
SELECT response_id, nx, ny, base_date, base_time,
  CASE WHEN http_status IS NULL THEN 'timeout'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN NOT parsed THEN 'malformed'
       WHEN code = '03' OR coalesce(n, 0) = 0 THEN 'no_data'
       WHEN code IS DISTINCT FROM '00' THEN 'api_error'
       ELSE 'ok' END AS status,
  CAST(CASE WHEN parsed THEN coalesce(n, 0) END AS INTEGER) AS item_count
FROM c
