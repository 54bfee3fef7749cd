-- duplicate_lines: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
