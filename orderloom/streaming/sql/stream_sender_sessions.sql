-- A session starts at each file that follows a pause of over 30 minutes.
WITH pauses AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER by_time) AS pause
    FROM edi_files WHERE sender IS NOT NULL
    WINDOW by_time AS (PARTITION BY sender ORDER BY received_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER by_time AS session_no FROM pauses
    WINDOW by_time AS (PARTITION BY sender ORDER BY received_at)
)
SELECT sender, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS file_count, sum(octet_length(file_bytes))::BIGINT AS byte_count
FROM numbered GROUP BY sender, session_no
