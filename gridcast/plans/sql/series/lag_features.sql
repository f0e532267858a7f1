-- One- and two-hour lags of imputed rain type and label, back-filled.
SELECT city, timestamp, pty_lag1, pty_lag2, delay_hours_lag1, delay_hours_lag2 FROM lags
