-- Days from order to load, per month.
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(*) FILTER (lag_days < 0) AS early_orders,
       count(*) FILTER (date_diff('month', order_date, loaded_on) > 0) AS after_month_end,
       list_sort(list(lag_days))[(50 * count(*) + 99) // 100] AS median_lag_days,
       list_sort(list(lag_days))[(95 * count(*) + 99) // 100] AS p95_lag_days,
       max(lag_days) AS max_lag_days
FROM (
    SELECT order_date, timezone('UTC', created_at)::DATE AS loaded_on,
           (loaded_on - order_date)::INT AS lag_days
    FROM core_order
)
GROUP BY order_month
