SELECT * FROM log_changes JOIN plain_rows USING (doc)
