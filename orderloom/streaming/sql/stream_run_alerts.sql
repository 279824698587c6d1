-- The runs that failed, hang or took over an hour, by the log's own clock.
-- uses: audit_current_state
WITH clock AS (SELECT max(greatest(started_at, finished_at)) FROM run_log)
FROM (
    SELECT run_id,
           CASE WHEN status = 'FAILED' THEN 'failed'
                WHEN finished_at IS NULL AND (FROM clock) > started_at + INTERVAL 1 HOUR THEN 'stuck'
                WHEN duration_seconds > 3600 THEN 'slow' END AS alert,
           started_at, message
    FROM audit_current_state
) WHERE alert IS NOT NULL
