-- The values that break their column's rules.
-- uses: csv_values
SELECT folder, file_name, record_no, column_name,
       CASE WHEN field IS NULL THEN if(required, 'missing', NULL)
            WHEN length(field) > max_length THEN 'too_long'
            WHEN NOT CASE kind
                WHEN 'date' THEN regexp_full_match(field, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                    AND trim(field) >= '0001' AND try_cast(field AS DATE) IS NOT NULL
                WHEN 'int' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *')
                    AND try_cast(field AS INT) IS NOT NULL
                WHEN 'decimal' THEN try_cast(field AS DECIMAL(18,4)) IS NOT NULL AND
                    regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            END THEN 'bad_type' END AS fault,
       field AS bad_value
FROM csv_values WHERE fault IS NOT NULL
