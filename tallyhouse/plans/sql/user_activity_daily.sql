SELECT * EXCLUDE (as_of) FROM activity_mart
