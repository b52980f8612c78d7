SELECT * EXCLUDE (year, month) FROM $keyed_trips
