SELECT * EXCLUDE (as_of) FROM support_mart
