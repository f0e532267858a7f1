-- Cities whose series cannot be built, with the first reason.
SELECT city, reason FROM quarantine WHERE reason IS NOT NULL
