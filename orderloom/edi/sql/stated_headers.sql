-- The last order number, buyer and supplier that each *.edi file states.
-- uses: file_segments
SELECT file_name,
       arg_max(split_part(segment, '+', 3), place)
           FILTER (prefix(segment, 'BGM+220+')) AS external_order_no,
       arg_max(split_part(split_part(segment, '+', 3), ':', 1), place)
           FILTER (prefix(segment, 'NAD+BY+')) AS buyer_code,
       arg_max(split_part(split_part(segment, '+', 3), ':', 1), place)
           FILTER (prefix(segment, 'NAD+SU+')) AS supplier_code
FROM edi_files LEFT JOIN file_segments USING (file_name)
WHERE suffix(file_name, '.edi')
GROUP BY file_name
