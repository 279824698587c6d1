-- The columns of the four CSV files and their rules.
SELECT * FROM (VALUES
    ('OrderHeader.csv', 'ExternalOrderNo', 'text', true, 64),
    ('OrderHeader.csv', 'OrderDate', 'date', true, NULL),
    ('OrderHeader.csv', 'BuyerCode', 'text', true, 50),
    ('OrderHeader.csv', 'SupplierCode', 'text', false, 50),
    ('OrderHeader.csv', 'Currency', 'text', false, 3),
    ('OrderLine.csv', 'ExternalOrderNo', 'text', true, 64),
    ('OrderLine.csv', 'LineNo', 'int', true, NULL),
    ('OrderLine.csv', 'SKU', 'text', true, 64),
    ('OrderLine.csv', 'Quantity', 'decimal', true, NULL),
    ('OrderLine.csv', 'UnitPrice', 'decimal', false, NULL),
    ('Customer.csv', 'CustomerCode', 'text', true, 50),
    ('Customer.csv', 'CustomerName', 'text', true, 200),
    ('Customer.csv', 'City', 'text', false, 100),
    ('Customer.csv', 'Country', 'text', false, 2),
    ('Product.csv', 'SKU', 'text', true, 64),
    ('Product.csv', 'ProductName', 'text', true, 200),
    ('Product.csv', 'UoM', 'text', false, 16),
    ('Product.csv', 'ListPrice', 'decimal', false, NULL)
) AS rules(file_name, column_name, kind, required, max_length)
