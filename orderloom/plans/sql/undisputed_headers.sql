-- The staged headers whose order number has one version only, once each.
SELECT * FROM (SELECT DISTINCT * FROM stg_order_header)
QUALIFY count(*) OVER (PARTITION BY external_order_no) = 1
