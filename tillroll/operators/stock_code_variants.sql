-- stock_code_variants: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT upper(regexp_replace(stock_code, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS stock_code, list_sort(list(DISTINCT stock_code)) AS forms, count(*) AS lines FROM invoice_lines GROUP BY 1 HAVING count(DISTINCT stock_code) >= 2
