-- The distinct contents of each sender's *.edi files.
SELECT DISTINCT sender, sha256(file_bytes) AS content_sha256, octet_length(file_bytes) AS byte_count
FROM edi_files WHERE suffix(file_name, '.edi')
