-- Earliest non-null value of each column per city and hour.
SELECT city, hour_start, pty, reh, rn1, t1h, uuu, vec, vvv, wsd, delay_hours FROM hourly
