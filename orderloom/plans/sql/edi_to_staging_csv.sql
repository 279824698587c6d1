-- Control totals of the four data sets that the inbox gives.
-- uses: edi_order_headers edi_order_lines edi_parties edi_products
WITH records AS (
    SELECT 'OrderHeader.csv' AS csv_name, NULL AS quantity,
           [external_order_no, order_date::TEXT, buyer_code, supplier_code, currency] AS fields
    FROM edi_order_headers
    UNION ALL
    SELECT 'OrderLine.csv', quantity,
           [external_order_no, line_no::TEXT, sku, quantity::TEXT, unit_price::TEXT]
    FROM edi_order_lines
    UNION ALL
    SELECT 'Customer.csv', NULL, [customer_code, customer_name, city, country] FROM edi_parties
    UNION ALL
    SELECT 'Product.csv', NULL, [sku, product_name, uom, list_price::TEXT] FROM edi_products
), written AS (
    SELECT * REPLACE (list_transform(fields, lambda field: nullif(field, '')) AS fields) FROM records
)
SELECT csv_name, header_line, count(fields) AS row_count, count(DISTINCT fields) AS distinct_rows,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS empty_fields,
       if(csv_name = 'OrderLine.csv', coalesce(sum(quantity), 0), NULL) AS quantity_sum
FROM (VALUES
    ('OrderHeader.csv', 'ExternalOrderNo,OrderDate,BuyerCode,SupplierCode,Currency'),
    ('OrderLine.csv', 'ExternalOrderNo,LineNo,SKU,Quantity,UnitPrice'),
    ('Customer.csv', 'CustomerCode,CustomerName,City,Country'),
    ('Product.csv', 'SKU,ProductName,UoM,ListPrice')
) AS data_sets(csv_name, header_line)
LEFT JOIN written USING (csv_name)
GROUP BY csv_name, header_line
