-- The load log with the ASCII letters of each table name in lower case.
SELECT *, translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target FROM load_log
