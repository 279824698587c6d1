-- The segments of each message. Private-use characters stand in for escaped service characters.
WITH texts AS (
    SELECT file_name,
           decode(file_bytes, 'ignore').replace('??', chr(57344)).replace('?''', chr(57345))
               .replace('?+', chr(57346)).replace('?:', chr(57347)).replace('?', '')
               .string_split('''') AS pieces
    FROM edi_files WHERE suffix(file_name, '.edi')
), trimmed AS (
    SELECT file_name, generate_subscripts(pieces, 1) AS place,
           regexp_replace(unnest(pieces), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS segment
    FROM texts
), numbered AS (
    SELECT *, (count(*) FILTER (prefix(segment, 'UNH+')) OVER so_far)::INT AS message_no
    FROM trimmed WHERE segment <> ''
    WINDOW so_far AS (PARTITION BY file_name ORDER BY place)
)
SELECT *, string_split(segment, '+') AS elements
FROM numbered WHERE message_no > 0
QUALIFY place <= coalesce(
    min(place) FILTER (prefix(segment, 'UNT+')) OVER (PARTITION BY file_name, message_no), place
)
