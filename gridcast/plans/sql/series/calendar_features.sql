-- Calendar, cyclical-hour and holiday features of every grid hour.
SELECT city, timestamp, day, hour, sin_hour, cos_hour, is_weekend, day_of_week_encoded, is_holiday FROM calendar
