-- uses: clean_rows
SELECT * EXCLUDE (payload, is_malformed, validation_status) FROM clean_rows
