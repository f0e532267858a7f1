-- Location context per grid hour, back-filled from the next observed hour.
SELECT city, timestamp, nx, ny, admin_district_code FROM filled
