-- Every non-empty SKU of the accepted files.
-- uses: edi_order_lines
SELECT DISTINCT sku, sku AS product_name, 'EA' AS uom, 0::DECIMAL(18,4) AS list_price
FROM edi_order_lines WHERE sku <> ''
