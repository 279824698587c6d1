-- The staged lines whose order and line number have one version only, once each.
SELECT *, round(quantity::DECIMAL(38,4) * coalesce(unit_price, 0), 2)::DECIMAL(32,2) AS net_amount
FROM (SELECT DISTINCT * FROM stg_order_line)
QUALIFY count(*) OVER (PARTITION BY external_order_no, line_no) = 1
