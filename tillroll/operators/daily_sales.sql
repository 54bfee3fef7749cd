-- daily_sales: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT CAST(invoice_ts AS DATE) AS invoice_date, count(DISTINCT invoice) AS invoices, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS customers FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) GROUP BY 1
