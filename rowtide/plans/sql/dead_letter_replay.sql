SELECT * EXCLUDE (doc) FROM recovered_changes
