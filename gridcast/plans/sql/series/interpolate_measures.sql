-- Measures and label filled linearly in elapsed time along each city's grid.
SELECT city, timestamp, reh, rn1, t1h, uuu, vec, vvv, wsd, delay_hours FROM filled
