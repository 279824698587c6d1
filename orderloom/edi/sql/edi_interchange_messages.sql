-- One row per message, with escapes removed from its values.
-- uses: message_segments
WITH stated AS (
    SELECT *, translate(
               split_part(elements[if(prefix(segment, 'FTX+'), 5, 3)], ':', 1),
               chr(57344) || chr(57345) || chr(57346) || chr(57347), '?''+:'
           ) AS component
    FROM message_segments
)
SELECT file_name, message_no,
       arg_max(component, place) FILTER (prefix(segment, 'BGM+220+')) AS external_order_no,
       arg_max(component, place) FILTER (prefix(segment, 'NAD+BY+')) AS buyer_code,
       arg_max(component, place) FILTER (prefix(segment, 'NAD+SU+')) AS supplier_code,
       arg_min_null(if(len(elements) >= 5, component, NULL), place)
           FILTER (prefix(segment, 'FTX+')) AS free_text,
       (count(*) FILTER (prefix(segment, 'LIN+')))::INT AS line_count
FROM stated GROUP BY file_name, message_no
