-- Sales from country to country.
-- uses: fact_sales_view
WITH flows AS (
    SELECT coalesce(currency, 'EUR') AS currency, b.country AS buyer_country,
           s.country AS supplier_country, count(DISTINCT order_id) AS order_count,
           sum(net_amount) AS net_amount
    FROM fact_sales_view f
    JOIN core_order USING (order_id)
    LEFT JOIN core_customer b ON b.customer_id = f.buyer_id
    LEFT JOIN core_customer s ON s.customer_id = f.supplier_id
    GROUP BY ALL
)
SELECT *, net_amount::DOUBLE / nullif(sum(net_amount) OVER outgoing, 0)::DOUBLE AS net_share
FROM flows WINDOW outgoing AS (PARTITION BY currency, buyer_country)
