-- invoice_totals: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT regexp_replace(invoice, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS invoice, min(invoice_ts) AS first_ts, min(customer_id) AS customer_id, min(regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS country, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0))), 0) AS DOUBLE) AS value, coalesce(contains(regexp_replace(invoice, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'C'), false) AS is_cancelled FROM invoice_lines GROUP BY 1
