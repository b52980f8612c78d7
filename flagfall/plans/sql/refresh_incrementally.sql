-- Adding the new rows must leave the layers as a full rebuild does.
FROM $refresh_end_to_end
