-- customer_country_conflicts: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT customer_id, CAST(count(DISTINCT c) AS INTEGER) AS n_countries, list_sort(list(DISTINCT c)) AS countries FROM (SELECT customer_id, regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS c FROM invoice_lines WHERE customer_id IS NOT NULL) GROUP BY customer_id HAVING count(DISTINCT c) >= 2
