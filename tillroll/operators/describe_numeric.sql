-- describe_numeric: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(CAST(quantity AS DOUBLE)) AS mean, stddev_samp(CAST(quantity AS DOUBLE)) AS std, min(CAST(quantity AS DOUBLE)) AS min, quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q75, max(CAST(quantity AS DOUBLE)) AS max FROM invoice_lines UNION ALL SELECT 'price' AS column_name, count(price) AS count, avg(CAST(price AS DOUBLE)) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS std, min(CAST(price AS DOUBLE)) AS min, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(price AS DOUBLE), 0.75) AS q75, max(CAST(price AS DOUBLE)) AS max FROM invoice_lines UNION ALL SELECT 'customer_id' AS column_name, count(customer_id) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std, min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS q75, max(CAST(customer_id AS DOUBLE)) AS max FROM invoice_lines
