-- Paid against listed amounts per buyer and year.
-- uses: dated_sales
SELECT *, (list_amount - net_amount)::DOUBLE / nullif(list_amount, 0)::DOUBLE AS discount_share
FROM (
    SELECT buyer_id, order_year, count(*) AS line_count,
           count(*) FILTER (unit_price > list_price) AS above_list_lines,
           sum(net_amount) AS net_amount,
           sum(round(quantity::DECIMAL(38,4) * list_price, 2)) AS list_amount
    FROM dated_sales JOIN core_product USING (product_id)
    WHERE quantity > 0 AND unit_price IS NOT NULL AND list_price > 0
    GROUP BY ALL
)
