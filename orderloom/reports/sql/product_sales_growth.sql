-- Each month of a product against all its earlier months.
-- uses: monthly_product_sales
SELECT product_id, m.order_month, m.net_amount,
       coalesce(sum(e.net_amount) FILTER (date_diff('month', e.order_month, m.order_month) = 1), 0)
           AS previous_month_net,
       coalesce(sum(e.net_amount) FILTER (date_diff('month', e.order_month, m.order_month) = 12), 0)
           AS previous_year_net,
       sum(e.net_amount) FILTER (year(e.order_month) = year(m.order_month)) AS year_to_date_net,
       if(previous_year_net > 0,
          (m.net_amount - previous_year_net)::DOUBLE / previous_year_net::DOUBLE, NULL) year_growth
FROM monthly_product_sales m JOIN monthly_product_sales e USING (product_id)
WHERE e.order_month <= m.order_month
GROUP BY product_id, m.order_month, m.net_amount
