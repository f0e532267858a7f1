-- Offered, inserted and resulting total rows of inserting computed features when absent.
SELECT count(*) AS offered,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM feature_delays s WHERE s.timestamp = f.timestamp AND s.city = f.city)) AS inserted,
  (SELECT count(*) FROM feature_delays) + count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM feature_delays s WHERE s.timestamp = f.timestamp AND s.city = f.city)) AS total
FROM features f
