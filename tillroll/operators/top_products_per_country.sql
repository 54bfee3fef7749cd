-- top_products_per_country: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT country, CAST(rank AS INTEGER) AS rank, stock_code, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT country, stock_code, revenue, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code ASC) AS rank FROM (
    SELECT regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS country, upper(regexp_replace(stock_code, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS stock_code, coalesce(sum(CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0))), 0) AS revenue FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) GROUP BY 1, 2))
WHERE rank <= 5
