-- Each city's stored feature row with the greatest timestamp.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS rn FROM feature_delays
) WHERE rn = 1
