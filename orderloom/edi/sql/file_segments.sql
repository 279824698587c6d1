-- The trimmed, non-empty segments of each *.edi file, and how many lines have begun by then.
WITH pieces AS (
    SELECT file_name, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (
        SELECT file_name, string_split(decode(file_bytes, 'ignore'), '''') AS pieces
        FROM edi_files WHERE suffix(file_name, '.edi')
    )
), trimmed AS (
    SELECT file_name, place,
           regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS segment
    FROM pieces
)
SELECT *, (count(*) FILTER (prefix(segment, 'LIN+')) OVER so_far)::INT AS line_position
FROM trimmed WHERE segment <> ''
WINDOW so_far AS (PARTITION BY file_name ORDER BY place)
