-- Overlaps counted pair by pair.
-- uses: audit_current_state
WITH runs AS (FROM audit_current_state WHERE finished_at > started_at)
SELECT a.run_id, a.status, count(*) AS overlapping_runs,
       count(*) FILTER (b.started_at <= a.started_at) AS active_at_start
FROM runs a JOIN runs b
    ON a.started_at < b.finished_at AND b.started_at < a.finished_at AND a.run_id <> b.run_id
GROUP BY ALL
