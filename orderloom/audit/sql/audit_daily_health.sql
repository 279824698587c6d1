-- Outcomes and load times per day.
-- uses: audit_current_state
SELECT timezone('UTC', started_at)::DATE AS run_day, count(*) AS run_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       run_count - succeeded - failed AS unfinished, failed / run_count AS failure_share,
       count(load_seconds) AS load_count, median(load_seconds) AS median_load_seconds,
       max(load_seconds) AS max_load_seconds
FROM (
    SELECT *, if(status = 'SUCCESS' AND message = 'Load complete', duration_seconds, NULL)
               AS load_seconds
    FROM audit_current_state
)
GROUP BY run_day
