WITH facts AS (
    SELECT l.nx, l.ny, c.category_code, f.measurement_value,
           date_trunc('hour', d.base_date + to_minutes(60 * substr(t.padded, 1, 2)::INT + substr(t.padded, 3, 2)::INT)) AS hour_start
    FROM fact_weather_measurement f
    JOIN dim_date d USING (date_id)
    JOIN (SELECT time_id, CASE WHEN length(base_time) < 4 THEN lpad(base_time, 4, '0') ELSE base_time END AS padded FROM dim_time) t USING (time_id)
    JOIN dim_location l USING (location_id)
    JOIN dim_category c USING (category_id)
), "values" AS (
    SELECT nx, ny, hour_start, category_code, avg(measurement_value::DOUBLE) AS value
    FROM facts WHERE category_code IN ('REH', 'RN1', 'T1H', 'UUU', 'VVV', 'WSD') GROUP BY ALL
), hours AS (
    SELECT nx, ny, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM facts GROUP BY nx, ny
), gaps AS (
    SELECT * FROM hours CROSS JOIN (SELECT unnest(['REH', 'RN1', 'T1H', 'UUU', 'VVV', 'WSD']) AS category_code)
    ANTI JOIN "values" USING (nx, ny, hour_start, category_code)
)
SELECT g.nx, g.ny, g.hour_start, g.category_code, count(*) AS neighbours,
       sum(v.value / ((g.nx - v.nx) ** 2 + (g.ny - v.ny) ** 2)) / sum(1 / ((g.nx - v.nx) ** 2 + (g.ny - v.ny) ** 2)) AS value
FROM gaps g JOIN "values" v USING (hour_start, category_code)
WHERE (g.nx - v.nx) ** 2 + (g.ny - v.ny) ** 2 <= 80 * 80
GROUP BY ALL
