-- New date members of the unprocessed batch, ids after the largest stored id.
WITH batch AS (
  SELECT DISTINCT base_date FROM staging_weather WHERE processed = FALSE AND base_date IS NOT NULL
), fresh AS (
  SELECT base_date FROM batch WHERE base_date NOT IN (SELECT base_date FROM dim_date WHERE base_date IS NOT NULL)
), top AS (SELECT coalesce(max(date_id), 0) AS top FROM dim_date)
SELECT top.top + row_number() OVER (ORDER BY f.base_date) AS date_id,
  f.base_date,
  CAST(year(f.base_date) AS INTEGER) AS year,
  CAST(month(f.base_date) AS SMALLINT) AS month,
  CAST(day(f.base_date) AS SMALLINT) AS day,
  dayname(f.base_date) AS day_of_week,
  CASE WHEN f.base_date IN (SELECT holiday_date FROM holiday_calendar) THEN 'TRUE' ELSE 'FALSE' END AS is_holiday
FROM fresh f, top
