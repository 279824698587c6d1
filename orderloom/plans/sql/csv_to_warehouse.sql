-- The lines that a load of all sound CSV files inserts.
-- uses: sound_csv_records
WITH headers AS (
    SELECT DISTINCT texts['ExternalOrderNo'] AS external_order_no,
           texts['OrderDate']::DATE AS order_date, texts['Currency'] AS currency,
           texts['BuyerCode'] AS buyer_code, texts['SupplierCode'] AS supplier_code
    FROM sound_csv_records WHERE file_name = 'OrderHeader.csv'
), lines AS (
    SELECT DISTINCT texts['ExternalOrderNo'] AS external_order_no, texts['LineNo']::INT AS line_no,
           texts['SKU'] AS sku, texts['Quantity']::DECIMAL(18,4) AS quantity,
           texts['UnitPrice']::DECIMAL(18,4) AS unit_price
    FROM sound_csv_records WHERE file_name = 'OrderLine.csv'
), named AS (
    SELECT file_name, coalesce(texts['CustomerCode'], texts['SKU']) AS code,
           coalesce(texts['CustomerName'], texts['ProductName']) AS name, 0 AS precedence
    FROM sound_csv_records WHERE file_name IN ('Customer.csv', 'Product.csv')
    UNION SELECT 'Customer.csv', buyer_code, 'Buyer ' || buyer_code, 1 FROM headers
    UNION SELECT 'Customer.csv', supplier_code, 'Supplier ' || supplier_code, 2 FROM headers
    UNION SELECT 'Product.csv', sku, 'Product ' || sku, 1 FROM lines
), agreed AS (
    SELECT * FROM named
    QUALIFY count(*) OVER (PARTITION BY file_name, code ORDER BY precedence) = 1
), customers AS (
    SELECT coalesce(code, customer_code) AS buyer_code, coalesce(name, customer_name) AS buyer_name
    FROM core_customer
    FULL JOIN (FROM agreed WHERE file_name = 'Customer.csv') ON code = customer_code
), products AS (
    SELECT coalesce(code, sku) AS sku, coalesce(name, product_name) AS product_name
    FROM core_product FULL JOIN (FROM agreed WHERE file_name = 'Product.csv') ON code = sku
), all_orders AS (
    SELECT order_id, external_order_no, order_date, currency, b.customer_code AS buyer_code,
           s.customer_code AS supplier_code
    FROM core_order
    LEFT JOIN core_customer b ON b.customer_id = buyer_id
    LEFT JOIN core_customer s ON s.customer_id = supplier_id
    UNION ALL
    SELECT NULL, external_order_no, order_date, coalesce(currency, 'EUR'), buyer_code,
           if(supplier_code IN (SELECT buyer_code FROM customers), supplier_code, NULL)
    FROM (FROM headers QUALIFY count(*) OVER (PARTITION BY external_order_no) = 1)
    ANTI JOIN core_order USING (external_order_no)
    SEMI JOIN customers USING (buyer_code)
)
SELECT external_order_no, line_no, order_date, currency, buyer_code, buyer_name, supplier_code, sku,
       product_name, quantity, unit_price,
       round(quantity::DECIMAL(38,4) * coalesce(unit_price, 0), 2)::DECIMAL(32,2) AS net_amount
FROM (FROM lines QUALIFY count(*) OVER (PARTITION BY external_order_no, line_no) = 1)
JOIN all_orders USING (external_order_no)
JOIN products USING (sku)
LEFT JOIN customers USING (buyer_code)
ANTI JOIN core_order_line USING (order_id, line_no)
