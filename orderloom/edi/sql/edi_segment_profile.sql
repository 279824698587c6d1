-- Segments and files per tag and qualifier.
-- uses: file_segments
WITH kinds AS (
    SELECT *, split_part(segment, '+', 1) AS head,
           if(regexp_full_match(head, '[A-Z]{3}'), head, '?') AS tag,
           if(tag IN ('BGM', 'DTM', 'NAD', 'QTY', 'PRI'),
              split_part(split_part(segment, '+', 2), ':', 1), '') AS qualifier
    FROM file_segments
)
SELECT tag, qualifier, count(*) AS segment_count, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (regexp_matches(
           segment, '^(BGM\+220\+|DTM\+137:|NAD\+BY\+|NAD\+SU\+|LIN\+|QTY\+21:|PRI\+AAA:)'
       )) AS known_segments
FROM kinds GROUP BY tag, qualifier
