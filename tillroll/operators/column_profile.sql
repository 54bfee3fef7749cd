-- column_profile: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT * FROM (SELECT 'invoice' AS column_name, 1 AS position, 'string' AS data_type, count(invoice) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'stock_code' AS column_name, 2 AS position, 'string' AS data_type, count(stock_code) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'description' AS column_name, 3 AS position, 'string' AS data_type, count(description) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'quantity' AS column_name, 4 AS position, 'bigint' AS data_type, count(quantity) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'invoice_ts' AS column_name, 5 AS position, 'timestamp_ntz' AS data_type, count(invoice_ts) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'price' AS column_name, 6 AS position, 'double' AS data_type, count(price) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'customer_id' AS column_name, 7 AS position, 'bigint' AS data_type, count(customer_id) AS non_null, count(*) AS rows FROM invoice_lines UNION ALL SELECT 'country' AS column_name, 8 AS position, 'string' AS data_type, count(country) AS non_null, count(*) AS rows FROM invoice_lines)
