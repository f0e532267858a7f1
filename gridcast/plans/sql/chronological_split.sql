-- Saebyeol's training rows in time order; the last ceil(n / 5) are the test split.
WITH u AS (
  SELECT timestamp FROM feature_delays
  WHERE city = 'Saebyeol'
    AND pty IS NOT NULL AND NOT isnan(pty) AND reh IS NOT NULL AND NOT isnan(reh)
    AND rn1 IS NOT NULL AND NOT isnan(rn1) AND t1h IS NOT NULL AND NOT isnan(t1h)
    AND wsd IS NOT NULL AND NOT isnan(wsd) AND day IS NOT NULL AND hour IS NOT NULL
    AND sin_hour IS NOT NULL AND NOT isnan(sin_hour) AND cos_hour IS NOT NULL AND NOT isnan(cos_hour)
    AND is_weekend IS NOT NULL AND day_of_week_encoded IS NOT NULL
    AND pty_lag1 IS NOT NULL AND NOT isnan(pty_lag1) AND pty_lag2 IS NOT NULL AND NOT isnan(pty_lag2)
    AND delay_hours_lag1 IS NOT NULL AND NOT isnan(delay_hours_lag1)
    AND delay_hours_lag2 IS NOT NULL AND NOT isnan(delay_hours_lag2)
    AND delay_hours IS NOT NULL AND NOT isnan(delay_hours)
), s AS (
  SELECT timestamp,
    CASE WHEN row_number() OVER (ORDER BY timestamp) <= count(*) OVER () - ceil(count(*) OVER () / 5.0) THEN 'train' ELSE 'test' END AS split
  FROM u
)
SELECT timestamp, split,
  min(timestamp) FILTER (WHERE split = 'train') OVER () AS train_start,
  max(timestamp) FILTER (WHERE split = 'train') OVER () AS train_end
FROM s
