-- Streaks as islands in the sequence of ended runs.
-- uses: audit_current_state
WITH runs AS (
    SELECT *, lead(started_at) OVER in_order AS next_start, row_number() OVER in_order AS place,
           row_number() OVER (PARTITION BY status ORDER BY started_at, run_id) AS place_among_alike
    FROM audit_current_state WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW in_order AS (ORDER BY started_at, run_id)
)
SELECT arg_min(run_id, place) AS first_run_id, arg_max(run_id, place) AS last_run_id,
       count(*) AS failed_runs, min(started_at) AS began_at,
       arg_max_null(next_start, place) AS recovered_at, arg_min_null(message, place) AS first_error
FROM runs WHERE status = 'FAILED' GROUP BY place - place_among_alike
