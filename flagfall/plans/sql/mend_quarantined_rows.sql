SELECT * EXCLUDE (infinite_column) FROM $converted_rows WHERE infinite_column IS NOT NULL
