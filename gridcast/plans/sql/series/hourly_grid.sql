-- Every hour from each accepted city's first to last observed hour.
SELECT city, timestamp, observed FROM g
