-- The verdict on each pair of lake tables, by EXCEPT in both directions. (DuckDB)
WITH pairs AS (
    SELECT applies_to AS curr_table, setting_value AS prev_table FROM lake_settings WHERE setting = 'diff_pair'),
widths AS (
    SELECT table_name, max(len(string_split(line, chr(9)))) AS width FROM lake_lines WHERE line_no = 1 GROUP BY ALL),
new_rows AS (SELECT curr_table, line FROM pairs JOIN lake_lines ON table_name = curr_table WHERE line_no > 1),
old_rows AS (SELECT curr_table, line FROM pairs JOIN lake_lines ON table_name = prev_table WHERE line_no > 1),
added AS (SELECT curr_table, count(*) AS n FROM (FROM new_rows EXCEPT FROM old_rows) GROUP BY ALL),
lost AS (SELECT curr_table, count(*) AS n FROM (FROM old_rows EXCEPT FROM new_rows) GROUP BY ALL)
SELECT curr_table, prev_table,
       CASE WHEN c.width = p.width THEN coalesce(added.n, 0) END AS curr_vs_prev,
       CASE WHEN c.width = p.width THEN coalesce(lost.n, 0) END AS prev_vs_curr,
       CASE WHEN curr_vs_prev IS NULL THEN 'Failed' WHEN curr_vs_prev + prev_vs_curr = 0 THEN 'Matching'
            ELSE 'Not-Matching' END AS verdict
FROM pairs
LEFT JOIN added USING (curr_table)
LEFT JOIN lost USING (curr_table)
LEFT JOIN widths c ON c.table_name = curr_table
LEFT JOIN widths p ON p.table_name = prev_table
