SELECT * FROM unstored_records
