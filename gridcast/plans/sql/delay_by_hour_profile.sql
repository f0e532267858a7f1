-- Stored delay label by city, hour of day and weekend flag.
SELECT city, hour, is_weekend, count(*) AS rows, avg(delay_hours) AS avg_delay,
  avg(CASE WHEN delay_hours >= 0.5 THEN 1.0 ELSE 0.0 END) AS share_delayed
FROM feature_delays
WHERE delay_hours IS NOT NULL AND NOT isnan(delay_hours)
GROUP BY city, hour, is_weekend
