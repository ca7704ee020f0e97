-- uses: entry_times
SELECT * EXCLUDE (modified_utc) FROM entry_times
