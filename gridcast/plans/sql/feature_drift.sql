WITH usable AS (
    SELECT city, "timestamp", pty, reh, rn1, t1h, wsd, delay_hours FROM feature_delays
    WHERE len(list_filter([pty, reh, rn1, t1h, wsd, day, hour, sin_hour, cos_hour, is_weekend, day_of_week_encoded, pty_lag1, pty_lag2,
                           delay_hours_lag1, delay_hours_lag2, delay_hours], lambda x: x IS NULL OR isnan(x))) = 0
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC) * 5 < count(*) OVER (PARTITION BY city) + 5 AS recent FROM usable
), long AS (
    UNPIVOT placed ON pty, reh, rn1, t1h, wsd, delay_hours INTO NAME feature VALUE v
), sizes AS (
    SELECT city, feature, count(*) FILTER (NOT recent) AS earlier_rows, count(*) FILTER (recent) AS recent_rows FROM long GROUP BY ALL
), steps AS (
    SELECT city, feature, v, count(*) FILTER (NOT recent) AS earlier, count(*) FILTER (recent) AS newer FROM long GROUP BY ALL
), shares AS (
    SELECT city, feature, earlier_rows, recent_rows,
           abs(sum(earlier) OVER up_to / earlier_rows - sum(newer) OVER up_to / recent_rows) AS apart
    FROM steps JOIN sizes USING (city, feature)
    WHERE earlier_rows > 0
    WINDOW up_to AS (PARTITION BY city, feature ORDER BY v)
)
SELECT city, feature, earlier_rows, recent_rows, max(apart) AS drift FROM shares GROUP BY ALL
