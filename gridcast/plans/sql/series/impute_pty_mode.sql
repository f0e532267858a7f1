-- Rain type per grid hour with nulls set to the city's most frequent code.
SELECT city, timestamp, pty FROM imputed
