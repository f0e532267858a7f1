WITH facts AS (
    SELECT f.*, c.category_code, d.base_date + to_minutes(60 * substr(t.padded, 1, 2)::INT + substr(t.padded, 3, 2)::INT) AS "timestamp",
           f.measurement_value::DOUBLE * 100 AS v
    FROM fact_weather_measurement f
    JOIN dim_date d USING (date_id)
    JOIN (SELECT time_id, CASE WHEN length(base_time) < 4 THEN lpad(base_time, 4, '0') ELSE base_time END AS padded FROM dim_time) t USING (time_id)
    JOIN dim_category c USING (category_id)
    WHERE c.category_code IN ('REH', 'T1H', 'UUU', 'VVV', 'WSD')
), near AS (
    SELECT a.date_id, a.time_id, a.location_id, a.category_id, a."timestamp", a.category_code, a.measurement_value, round(a.v) AS v,
           list(round(b.v)) AS vs, median(round(b.v)) AS m
    FROM facts a JOIN facts b
      ON a.location_id = b.location_id AND a.category_code = b.category_code
     AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 6 HOUR AND a."timestamp" + INTERVAL 6 HOUR
    GROUP BY ALL
), judged AS (
    SELECT *, list_median(list_transform(vs, lambda x: abs(x - m))) AS dev FROM near WHERE len(vs) >= 5
)
SELECT date_id, time_id, location_id, category_id, "timestamp", category_code, measurement_value, m / 100 AS median, dev / 100 AS deviation
FROM judged WHERE abs(v - m) > 5 * dev
