-- Stored feature rows breaking the stored-feature rules, with every failed check in order.
WITH f AS (
  SELECT *,
    first_value(pty) OVER w AS prev_pty, first_value(delay_hours) OVER w AS prev_delay
  FROM feature_delays
  WINDOW w AS (PARTITION BY city ORDER BY timestamp RANGE BETWEEN INTERVAL '1 hour' PRECEDING AND INTERVAL '1 hour' PRECEDING)
), c AS (
  SELECT timestamp, city,
    (day IS NULL OR hour IS NULL OR sin_hour IS NULL OR isnan(sin_hour) OR cos_hour IS NULL OR isnan(cos_hour)
      OR is_weekend IS NULL OR day_of_week_encoded IS NULL
      OR pty IS NULL OR isnan(pty) OR reh IS NULL OR isnan(reh) OR rn1 IS NULL OR isnan(rn1)
      OR t1h IS NULL OR isnan(t1h) OR wsd IS NULL OR isnan(wsd)
      OR pty_lag1 IS NULL OR isnan(pty_lag1) OR pty_lag2 IS NULL OR isnan(pty_lag2)
      OR delay_hours_lag1 IS NULL OR isnan(delay_hours_lag1) OR delay_hours_lag2 IS NULL OR isnan(delay_hours_lag2)
      OR delay_hours IS NULL OR isnan(delay_hours)) AS missing,
    (coalesce(hour < 0 OR hour > 23, FALSE) OR coalesce(day < 1 OR day > 31, FALSE)
      OR coalesce(is_weekend NOT IN (0, 1), FALSE)
      OR coalesce(day_of_week_encoded < 0 OR day_of_week_encoded > 6, FALSE)
      OR coalesce(delay_hours < 0, FALSE)) AS out_of_range,
    (coalesce(hour <> hour(timestamp), FALSE) OR coalesce(day <> day(timestamp), FALSE)
      OR coalesce(is_weekend <> CAST(dayname(timestamp) IN ('Saturday', 'Sunday') AS INTEGER), FALSE)) AS calendar,
    (coalesce(pty_lag1 <> prev_pty, FALSE) OR coalesce(delay_hours_lag1 <> prev_delay, FALSE)) AS lags
  FROM f
)
SELECT timestamp, city,
  list_filter([CASE WHEN missing THEN 'missing' END, CASE WHEN out_of_range THEN 'range' END,
               CASE WHEN calendar THEN 'calendar' END, CASE WHEN lags THEN 'lags' END], lambda x: x IS NOT NULL) AS reasons
FROM c
WHERE missing OR out_of_range OR calendar OR lags
