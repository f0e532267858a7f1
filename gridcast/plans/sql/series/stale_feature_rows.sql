-- Stored feature rows that differ from those all present facts give.
, pairs AS (
  SELECT s.timestamp, s.city, c.name,
    CASE WHEN NOT isnan(c.stored) THEN c.stored END AS stored, CASE WHEN NOT isnan(c.now) THEN c.now END AS now, c.place
  FROM (SELECT DISTINCT * FROM feature_delays) s JOIN features f ON f.timestamp = s.timestamp AND f.city = s.city,
  LATERAL (VALUES
    (1, 'pty', s.pty, f.pty), (2, 'reh', s.reh, f.reh), (3, 'rn1', s.rn1, f.rn1), (4, 't1h', s.t1h, f.t1h),
    (5, 'wsd', s.wsd, f.wsd), (6, 'pty_lag1', s.pty_lag1, f.pty_lag1), (7, 'pty_lag2', s.pty_lag2, f.pty_lag2),
    (8, 'delay_hours_lag1', s.delay_hours_lag1, f.delay_hours_lag1),
    (9, 'delay_hours_lag2', s.delay_hours_lag2, f.delay_hours_lag2),
    (10, 'delay_hours', s.delay_hours, f.delay_hours)) c(place, name, stored, now)
)
SELECT timestamp, city,
  list(name ORDER BY place) FILTER (WHERE (stored IS NULL) <> (now IS NULL) OR abs(stored - now) > 0.000001) AS changed,
  max(CASE WHEN name = 'delay_hours' THEN stored END) AS stored_delay,
  max(CASE WHEN name = 'delay_hours' THEN now END) AS current_delay
FROM pairs
GROUP BY timestamp, city
HAVING changed IS NOT NULL AND len(changed) > 0
