SELECT * FROM hours_by_day
