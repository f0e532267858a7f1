-- Hourly delay features for every accepted city over all stored facts.
SELECT * FROM features
