FROM $standardize_trips
