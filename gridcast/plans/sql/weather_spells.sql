WITH hours AS (
    SELECT f.location_id, k.kind,
           d.base_date + to_hours(substr(CASE WHEN length(t.base_time) < 4 THEN lpad(t.base_time, 4, '0') ELSE t.base_time END, 1, 2)::INT) AS h,
           max(k.sign * f.measurement_value) AS peak
    FROM fact_weather_measurement f
    JOIN dim_date d USING (date_id) JOIN dim_time t USING (time_id) JOIN dim_category c USING (category_id)
    JOIN (VALUES ('rain', 'RN1', 1, 1), ('wind', 'WSD', 1, 7), ('frost', 'T1H', -1, 0.01), ('heat', 'T1H', 1, 30.01)) k(kind, code, sign, least)
      ON c.category_code = k.code AND k.sign * f.measurement_value >= k.least
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(h - lag(h) OVER w > INTERVAL 2 HOUR, true)::INT AS starts FROM hours WINDOW w AS (PARTITION BY location_id, kind ORDER BY h)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY location_id, kind ORDER BY h) AS spell FROM marked
)
SELECT location_id, kind, min(h) AS start_hour, max(h) AS end_hour, count(*) AS hours,
       (CASE WHEN kind = 'frost' THEN -1 ELSE 1 END * max(peak))::DECIMAL(10, 2) AS peak
FROM numbered GROUP BY location_id, kind, spell
