SELECT * FROM period_rows
