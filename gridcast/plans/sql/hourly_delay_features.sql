-- Each accepted city's latest row built from the three hours ending at the latest observed hour.
WITH star AS (
  SELECT l.city, k.category_code, CAST(f.measurement_value AS DOUBLE) AS value,
    l.nx, l.ny, l.admin_district_code, d.base_date,
    CASE WHEN length(t.base_time) >= 4 THEN t.base_time ELSE lpad(t.base_time, 4, '0') END AS pt
  FROM fact_weather_measurement f
  LEFT JOIN dim_date d USING (date_id) LEFT JOIN dim_time t USING (time_id)
  LEFT JOIN dim_location l USING (location_id) LEFT JOIN dim_category k USING (category_id)
), rows AS (
  SELECT city, category_code, value, nx, ny, admin_district_code,
    CAST(base_date AS TIMESTAMP) + to_hours(CAST(substr(pt, 1, 2) AS INTEGER)) + to_minutes(CAST(substr(pt, 3, 2) AS INTEGER)) AS ts
  FROM star
  WHERE city IS NOT NULL AND base_date IS NOT NULL AND regexp_full_match(pt, '[0-9]{4}')
    AND CAST(substr(pt, 1, 2) AS INTEGER) < 24 AND CAST(substr(pt, 3, 2) AS INTEGER) < 60
), latest AS (
  SELECT max(date_trunc('hour', ts)) AS h FROM rows
), wrows AS (
  SELECT rows.* FROM rows, latest WHERE rows.ts >= latest.h - INTERVAL '2 hours' AND rows.ts <= latest.h
), per_cell AS (
  SELECT city, ts, category_code, count(*) AS n FROM wrows GROUP BY city, ts, category_code
), quarantine AS (
  SELECT city,
    CASE WHEN max(n) >= 2 THEN 'duplicate_cell'
         WHEN count(*) FILTER (WHERE category_code = 'PTY') = 0 OR count(*) FILTER (WHERE category_code = 'REH') = 0
           OR count(*) FILTER (WHERE category_code = 'RN1') = 0 OR count(*) FILTER (WHERE category_code = 'T1H') = 0
           OR count(*) FILTER (WHERE category_code = 'WSD') = 0 THEN 'missing_measure' END AS reason
  FROM per_cell GROUP BY city
), ok AS (
  SELECT * FROM wrows WHERE city NOT IN (SELECT city FROM quarantine WHERE reason IS NOT NULL)
), wide AS (
  SELECT city, ts,
    max(value) FILTER (WHERE category_code = 'PTY') AS pty, max(value) FILTER (WHERE category_code = 'REH') AS reh,
    max(value) FILTER (WHERE category_code = 'RN1') AS rn1, max(value) FILTER (WHERE category_code = 'T1H') AS t1h,
    max(value) FILTER (WHERE category_code = 'UUU') AS uuu, max(value) FILTER (WHERE category_code = 'VEC') AS vec,
    max(value) FILTER (WHERE category_code = 'VVV') AS vvv, max(value) FILTER (WHERE category_code = 'WSD') AS wsd,
    min(nx) AS nx, min(ny) AS ny, min(admin_district_code) AS admin_district_code
  FROM ok GROUP BY city, ts
), ruled AS (
  SELECT *,
    least((CASE WHEN pty >= 1 THEN 0.5 ELSE 0.0 END) + (CASE WHEN rn1 >= 1 THEN 0.25 ELSE 0.0 END)
        + (CASE WHEN wsd >= 7 THEN 0.25 ELSE 0.0 END) + (CASE WHEN t1h < 0 OR t1h > 30 THEN 0.5 ELSE 0.0 END), 3.0) AS rule,
    (CAST(('0x' || substr(md5('42|' || city || '|' || strftime(ts, '%Y-%m-%d %H')), 1, 8)) AS BIGINT)
       / 4294967296.0 * 2.0 - 1.0) * 0.2 AS noise
  FROM wide
), labelled AS (
  SELECT *, greatest(0.0, rule + noise) AS delay_hours FROM ruled
), hourly AS (
  SELECT city, date_trunc('hour', ts) AS hour_start,
    arg_min(pty, ts) FILTER (WHERE pty IS NOT NULL) AS pty, arg_min(reh, ts) FILTER (WHERE reh IS NOT NULL) AS reh,
    arg_min(rn1, ts) FILTER (WHERE rn1 IS NOT NULL) AS rn1, arg_min(t1h, ts) FILTER (WHERE t1h IS NOT NULL) AS t1h,
    arg_min(uuu, ts) FILTER (WHERE uuu IS NOT NULL) AS uuu, arg_min(vec, ts) FILTER (WHERE vec IS NOT NULL) AS vec,
    arg_min(vvv, ts) FILTER (WHERE vvv IS NOT NULL) AS vvv, arg_min(wsd, ts) FILTER (WHERE wsd IS NOT NULL) AS wsd,
    arg_min(delay_hours, ts) FILTER (WHERE delay_hours IS NOT NULL) AS delay_hours,
    arg_min(nx, ts) FILTER (WHERE nx IS NOT NULL) AS nx, arg_min(ny, ts) FILTER (WHERE ny IS NOT NULL) AS ny,
    arg_min(admin_district_code, ts) FILTER (WHERE admin_district_code IS NOT NULL) AS admin_district_code
  FROM labelled GROUP BY city, date_trunc('hour', ts)
), bounds AS (
  SELECT city, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly GROUP BY city
), grid AS (
  SELECT city, unnest(generate_series(lo, hi, INTERVAL '1 hour')) AS timestamp FROM bounds
), g AS (
  SELECT grid.city, grid.timestamp, h.hour_start IS NOT NULL AS observed,
    h.pty, h.reh, h.rn1, h.t1h, h.uuu, h.vec, h.vvv, h.wsd, h.delay_hours, h.nx, h.ny, h.admin_district_code,
    epoch(grid.timestamp) AS e
  FROM grid LEFT JOIN hourly h ON h.city = grid.city AND h.hour_start = grid.timestamp
), nb AS (
  SELECT *,
    last_value(reh IGNORE NULLS) OVER p AS reh0, last_value(CASE WHEN reh IS NOT NULL THEN e END IGNORE NULLS) OVER p AS reh_t0,
    first_value(reh IGNORE NULLS) OVER n AS reh1, first_value(CASE WHEN reh IS NOT NULL THEN e END IGNORE NULLS) OVER n AS reh_t1,
    last_value(rn1 IGNORE NULLS) OVER p AS rn10, last_value(CASE WHEN rn1 IS NOT NULL THEN e END IGNORE NULLS) OVER p AS rn1_t0,
    first_value(rn1 IGNORE NULLS) OVER n AS rn11, first_value(CASE WHEN rn1 IS NOT NULL THEN e END IGNORE NULLS) OVER n AS rn1_t1,
    last_value(t1h IGNORE NULLS) OVER p AS t1h0, last_value(CASE WHEN t1h IS NOT NULL THEN e END IGNORE NULLS) OVER p AS t1h_t0,
    first_value(t1h IGNORE NULLS) OVER n AS t1h1, first_value(CASE WHEN t1h IS NOT NULL THEN e END IGNORE NULLS) OVER n AS t1h_t1,
    last_value(uuu IGNORE NULLS) OVER p AS uuu0, last_value(CASE WHEN uuu IS NOT NULL THEN e END IGNORE NULLS) OVER p AS uuu_t0,
    first_value(uuu IGNORE NULLS) OVER n AS uuu1, first_value(CASE WHEN uuu IS NOT NULL THEN e END IGNORE NULLS) OVER n AS uuu_t1,
    last_value(vec IGNORE NULLS) OVER p AS vec0, last_value(CASE WHEN vec IS NOT NULL THEN e END IGNORE NULLS) OVER p AS vec_t0,
    first_value(vec IGNORE NULLS) OVER n AS vec1, first_value(CASE WHEN vec IS NOT NULL THEN e END IGNORE NULLS) OVER n AS vec_t1,
    last_value(vvv IGNORE NULLS) OVER p AS vvv0, last_value(CASE WHEN vvv IS NOT NULL THEN e END IGNORE NULLS) OVER p AS vvv_t0,
    first_value(vvv IGNORE NULLS) OVER n AS vvv1, first_value(CASE WHEN vvv IS NOT NULL THEN e END IGNORE NULLS) OVER n AS vvv_t1,
    last_value(wsd IGNORE NULLS) OVER p AS wsd0, last_value(CASE WHEN wsd IS NOT NULL THEN e END IGNORE NULLS) OVER p AS wsd_t0,
    first_value(wsd IGNORE NULLS) OVER n AS wsd1, first_value(CASE WHEN wsd IS NOT NULL THEN e END IGNORE NULLS) OVER n AS wsd_t1,
    last_value(delay_hours IGNORE NULLS) OVER p AS dh0, last_value(CASE WHEN delay_hours IS NOT NULL THEN e END IGNORE NULLS) OVER p AS dh_t0,
    first_value(delay_hours IGNORE NULLS) OVER n AS dh1, first_value(CASE WHEN delay_hours IS NOT NULL THEN e END IGNORE NULLS) OVER n AS dh_t1,
    first_value(nx IGNORE NULLS) OVER n AS nx_next, first_value(ny IGNORE NULLS) OVER n AS ny_next,
    first_value(admin_district_code IGNORE NULLS) OVER n AS adc_next
  FROM g
  WINDOW p AS (PARTITION BY city ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         n AS (PARTITION BY city ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT city, timestamp, observed, pty,
    coalesce(reh, reh0 + (reh1 - reh0) * (e - reh_t0) / (reh_t1 - reh_t0), reh0) AS reh,
    coalesce(rn1, rn10 + (rn11 - rn10) * (e - rn1_t0) / (rn1_t1 - rn1_t0), rn10) AS rn1,
    coalesce(t1h, t1h0 + (t1h1 - t1h0) * (e - t1h_t0) / (t1h_t1 - t1h_t0), t1h0) AS t1h,
    coalesce(uuu, uuu0 + (uuu1 - uuu0) * (e - uuu_t0) / (uuu_t1 - uuu_t0), uuu0) AS uuu,
    coalesce(vec, vec0 + (vec1 - vec0) * (e - vec_t0) / (vec_t1 - vec_t0), vec0) AS vec,
    coalesce(vvv, vvv0 + (vvv1 - vvv0) * (e - vvv_t0) / (vvv_t1 - vvv_t0), vvv0) AS vvv,
    coalesce(wsd, wsd0 + (wsd1 - wsd0) * (e - wsd_t0) / (wsd_t1 - wsd_t0), wsd0) AS wsd,
    coalesce(delay_hours, dh0 + (dh1 - dh0) * (e - dh_t0) / (dh_t1 - dh_t0), dh0) AS delay_hours,
    coalesce(nx, nx_next) AS nx, coalesce(ny, ny_next) AS ny, coalesce(admin_district_code, adc_next) AS admin_district_code
  FROM nb
), modes AS (
  SELECT city, pty AS pty_mode FROM (
    SELECT city, pty, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, pty ASC) AS rn
    FROM g WHERE pty IS NOT NULL GROUP BY city, pty) WHERE rn = 1
), imputed AS (
  SELECT f.* EXCLUDE (pty), coalesce(f.pty, m.pty_mode) AS pty
  FROM filled f LEFT JOIN modes m USING (city)
), calendar AS (
  SELECT *, day(timestamp) AS day, hour(timestamp) AS hour,
    sin(2.0 * pi() * hour(timestamp) / 24.0) AS sin_hour, cos(2.0 * pi() * hour(timestamp) / 24.0) AS cos_hour,
    CAST(dayname(timestamp) IN ('Saturday', 'Sunday') AS INTEGER) AS is_weekend,
    CAST(list_position(['Friday', 'Monday', 'Saturday', 'Sunday', 'Thursday', 'Tuesday', 'Wednesday'], dayname(timestamp)) - 1 AS SMALLINT) AS day_of_week_encoded,
    CAST(CAST(timestamp AS DATE) IN (SELECT holiday_date FROM holiday_calendar) AS INTEGER) AS is_holiday
  FROM imputed
), lagged AS (
  SELECT *,
    lag(pty, 1) OVER o AS pty_lag1_raw, lag(pty, 2) OVER o AS pty_lag2_raw,
    lag(delay_hours, 1) OVER o AS dh_lag1_raw, lag(delay_hours, 2) OVER o AS dh_lag2_raw
  FROM calendar
  WINDOW o AS (PARTITION BY city ORDER BY timestamp)
), lags AS (
  SELECT *,
    coalesce(pty_lag1_raw, first_value(pty_lag1_raw IGNORE NULLS) OVER n) AS pty_lag1,
    coalesce(pty_lag2_raw, first_value(pty_lag2_raw IGNORE NULLS) OVER n) AS pty_lag2,
    coalesce(dh_lag1_raw, first_value(dh_lag1_raw IGNORE NULLS) OVER n) AS delay_hours_lag1,
    coalesce(dh_lag2_raw, first_value(dh_lag2_raw IGNORE NULLS) OVER n) AS delay_hours_lag2
  FROM lagged
  WINDOW n AS (PARTITION BY city ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), features AS (
  SELECT timestamp, city, day, hour, sin_hour, cos_hour, is_weekend, day_of_week_encoded,
    coalesce(pty, first_value(pty IGNORE NULLS) OVER n) AS pty,
    coalesce(reh, first_value(reh IGNORE NULLS) OVER n) AS reh,
    coalesce(rn1, first_value(rn1 IGNORE NULLS) OVER n) AS rn1,
    coalesce(t1h, first_value(t1h IGNORE NULLS) OVER n) AS t1h,
    coalesce(wsd, first_value(wsd IGNORE NULLS) OVER n) AS wsd,
    pty_lag1, pty_lag2, delay_hours_lag1, delay_hours_lag2,
    coalesce(delay_hours, first_value(delay_hours IGNORE NULLS) OVER n) AS delay_hours
  FROM lags
  WINDOW n AS (PARTITION BY city ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS rn FROM features
) WHERE rn = 1
