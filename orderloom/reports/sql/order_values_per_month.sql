-- All order values of each month, among which the estimated quantiles must lie.
-- uses: order_totals
SELECT date_trunc('month', order_date)::DATE AS order_month, list(net_amount) AS order_values
FROM order_totals WHERE line_count > 0 GROUP BY ALL
