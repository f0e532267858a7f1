-- Saebyeol's usable feature rows as an ordered feature array and a log-scale target.
SELECT timestamp,
  [CAST(pty AS DOUBLE), reh, rn1, t1h, wsd, day, hour, sin_hour, cos_hour, is_weekend, day_of_week_encoded,
   pty_lag1, pty_lag2, delay_hours_lag1, delay_hours_lag2] AS features,
  ln(1 + delay_hours) AS label, delay_hours
FROM feature_delays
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
