SELECT * FROM actual
