-- Every field of the known CSV files. Record 0 is the header, and empty lines are skipped.
-- uses: csv_columns
WITH tokens AS (
    SELECT folder, file_name, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM (
        SELECT *, regexp_extract_all(file_text || chr(10), '("([^"]|"")*"|[^,\r\n]*)[,\r\n]') tokens
        FROM csv_files WHERE file_name IN (SELECT file_name FROM csv_columns)
    )
), fields AS (
    SELECT *, token[:-2] AS raw,
           count(*) FILTER (NOT suffix(token, ',')) OVER (
               PARTITION BY folder, file_name ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM tokens
), filled AS (
    SELECT * FROM fields
    QUALIFY sum(length(token)) OVER (PARTITION BY folder, file_name, line_no) > 1
)
SELECT folder, file_name,
       dense_rank() OVER (PARTITION BY folder, file_name ORDER BY line_no) - 1 AS record_no,
       row_number() OVER (PARTITION BY folder, file_name, line_no ORDER BY place) AS field_no,
       nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS field
FROM filled
