SELECT * FROM history_rows
