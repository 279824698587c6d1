-- Each message against its trailer.
-- uses: message_segments
WITH messages AS (
    SELECT file_name, message_no, count(*)::INT AS actual_segments,
           arg_min(elements[2], place) AS opened_as,
           any_value(elements) FILTER (prefix(segment, 'UNT+')) AS trailer
    FROM message_segments GROUP BY file_name, message_no
)
SELECT file_name, message_no, actual_segments,
       if(regexp_full_match(trailer[2], '[0-9]{1,9}'), trailer[2]::INT, NULL) AS declared_segments,
       CASE WHEN trailer IS NULL THEN 'no_trailer'
            WHEN declared_segments IS NULL THEN 'bad_count'
            WHEN declared_segments <> actual_segments THEN 'count_mismatch'
            WHEN trailer[3] IS DISTINCT FROM opened_as THEN 'reference_mismatch'
            ELSE 'ok' END AS verdict
FROM messages
