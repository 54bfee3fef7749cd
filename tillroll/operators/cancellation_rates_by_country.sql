-- cancellation_rates_by_country: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
SELECT country, count(DISTINCT invoice) AS invoices, count(DISTINCT invoice) FILTER (WHERE c) AS cancelled_invoices,
  count(*) AS lines, count(*) FILTER (WHERE c) AS cancelled_lines,
  CAST(coalesce(sum(value) FILTER (WHERE NOT c), 0) AS DOUBLE) AS sold_value,
  CAST(coalesce(-sum(value) FILTER (WHERE c), 0) AS DOUBLE) AS cancelled_value,
  count(*) FILTER (WHERE c) / count(*) AS cancel_share
FROM (SELECT regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS country, invoice, coalesce(contains(invoice, 'C'), false) AS c, CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0)) AS value FROM invoice_lines) GROUP BY country
