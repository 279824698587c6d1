-- What becomes of each of the four files of each drop.
-- uses: csv_columns csv_fields csv_value_faults
WITH files AS (
    SELECT folder, file_name, max(record_no) AS record_count,
           count(*) FILTER (record_no = 0) AS header_names,
           count(DISTINCT field) FILTER (record_no = 0 AND kind IS NOT NULL) AS known_names
    FROM csv_fields
    LEFT JOIN (SELECT file_name, column_name AS field, kind FROM csv_columns) USING (file_name, field)
    GROUP BY ALL
)
SELECT folder, file_name AS csv_name,
       CASE WHEN file_text IS NULL THEN 'missing'
            WHEN coalesce(record_count, 0) = 0 THEN 'empty'
            WHEN known_names < header_names OR faults > 0 THEN 'refused'
            ELSE 'loaded' END AS load_status,
       coalesce(record_count, 0) AS record_count,
       if(load_status = 'loaded', record_count, 0) AS rows_loaded
FROM (
    SELECT DISTINCT folder, unnest((SELECT list(DISTINCT file_name) FROM csv_columns)) AS file_name
    FROM csv_files
)
LEFT JOIN csv_files USING (folder, file_name)
LEFT JOIN files USING (folder, file_name)
LEFT JOIN (SELECT folder, file_name, count(*) AS faults FROM csv_value_faults GROUP BY ALL)
    USING (folder, file_name)
