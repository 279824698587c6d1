-- Each data record's text for each column of its staging table.
-- uses: csv_columns csv_fields
WITH header AS (
    SELECT folder, file_name, field AS column_name, min(field_no) AS field_no
    FROM csv_fields WHERE record_no = 0 GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT folder, file_name, record_no FROM csv_fields WHERE record_no > 0)
JOIN csv_columns USING (file_name)
LEFT JOIN header USING (folder, file_name, column_name)
LEFT JOIN csv_fields USING (folder, file_name, record_no, field_no)
