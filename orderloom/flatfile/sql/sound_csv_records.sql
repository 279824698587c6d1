-- The records of the files that load, each as a map from column name to text.
-- uses: csv_to_staging csv_values
SELECT folder, file_name, record_no, map(list(column_name), list(field)) AS texts
FROM csv_values
SEMI JOIN (SELECT folder, csv_name AS file_name FROM csv_to_staging WHERE load_status = 'loaded')
    USING (folder, file_name)
GROUP BY ALL
