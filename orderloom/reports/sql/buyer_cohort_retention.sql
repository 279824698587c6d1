-- Active buyers per cohort and later month.
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT buyer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
        FROM core_order GROUP BY buyer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT buyer_id) AS active_buyers, cohort_size,
       active_buyers / cohort_size AS retention
FROM core_order JOIN cohorts USING (buyer_id)
GROUP BY cohort_month, months_since, cohort_size
