-- revenue_by_country_month: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, count(*) AS lines, count(DISTINCT invoice) AS invoices, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS customers FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) GROUP BY 1, 2
