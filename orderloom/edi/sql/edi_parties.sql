-- Every buyer and supplier code of the accepted files.
-- uses: edi_rejected_files file_segments
SELECT DISTINCT split_part(split_part(segment, '+', 3), ':', 1) AS customer_code,
       customer_code AS customer_name, NULL::TEXT AS city, NULL::TEXT AS country
FROM file_segments ANTI JOIN edi_rejected_files USING (file_name)
WHERE prefix(segment, 'NAD+BY+') OR prefix(segment, 'NAD+SU+')
