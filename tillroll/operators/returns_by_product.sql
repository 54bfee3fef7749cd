-- returns_by_product: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT stock_code, sold, cancelled, CASE WHEN sold <> 0 THEN cancelled / sold END AS cancel_rate FROM (
  SELECT upper(regexp_replace(stock_code, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS stock_code,
         CAST(coalesce(sum(quantity) FILTER (WHERE NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0), 0) AS BIGINT) AS sold,
         CAST(coalesce(-sum(quantity) FILTER (WHERE coalesce(contains(invoice, 'C'), false)), 0) AS BIGINT) AS cancelled
  FROM invoice_lines GROUP BY 1) WHERE sold > 0 OR cancelled <> 0
