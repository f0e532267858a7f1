-- Every fact left-joined by id to its four dimensions.
SELECT f.date_id, f.time_id, f.location_id, f.category_id, f.measurement_value,
  d.base_date, d.year, d.month, d.day, d.day_of_week, d.is_holiday,
  t.base_time, t.hour, c.category_code, c.category_description, c.unit,
  l.nx, l.ny, l.admin_district_code, l.city, l.sub_address
FROM fact_weather_measurement f
LEFT JOIN dim_date d USING (date_id)
LEFT JOIN dim_time t USING (time_id)
LEFT JOIN dim_location l USING (location_id)
LEFT JOIN dim_category c USING (category_id)
