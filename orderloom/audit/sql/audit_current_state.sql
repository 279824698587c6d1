-- The current record of each run.
SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       count(*) OVER (PARTITION BY run_id) AS versions
FROM (SELECT DISTINCT * FROM run_log)
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY finished_at DESC NULLS LAST, status DESC, message DESC NULLS LAST, started_at DESC
) = 1
