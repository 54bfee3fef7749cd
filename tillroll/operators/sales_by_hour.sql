-- sales_by_hour: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT CAST(hour(invoice_ts) AS INTEGER) AS hour, count(DISTINCT invoice) AS invoices, count(*) AS lines, CAST(coalesce(sum(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS revenue FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) GROUP BY 1
