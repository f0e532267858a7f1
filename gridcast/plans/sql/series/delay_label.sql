-- Synthetic delay label of each wide row, with repeatable noise (seed 42, amplitude 0.2).
SELECT city, ts AS timestamp, rule, noise, delay_hours FROM labelled
