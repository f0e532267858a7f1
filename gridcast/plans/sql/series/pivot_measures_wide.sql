-- One wide row per accepted city and observation time.
SELECT city, ts AS timestamp, pty, reh, rn1, t1h, uuu, vec, vvv, wsd FROM wide
