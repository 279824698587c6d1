-- Orders compared by their parties, their date and the full list of their lines.
WITH contents AS (
    SELECT order_id, count(*) AS line_count,
           list_sort(list((product_id, quantity, unit_price))) AS lines
    FROM core_order_line GROUP BY order_id
)
SELECT order_id, external_order_no, first_value(order_id) OVER alike AS original_order_id,
       count(*) OVER alike AS group_size, line_count
FROM core_order JOIN contents USING (order_id)
WINDOW alike AS (
    PARTITION BY buyer_id, supplier_id, order_date, lines ORDER BY created_at, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY order_id <> original_order_id
