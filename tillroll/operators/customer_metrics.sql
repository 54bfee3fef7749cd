-- customer_metrics: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
WITH scoring AS (
  SELECT customer_id, CAST(invoice_ts AS DATE) AS d, invoice, CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0)) AS value
  FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) AND customer_id IS NOT NULL
),
per_customer AS (
  SELECT customer_id, max(d) AS last_date, count(DISTINCT d) AS purchase_days,
         count(DISTINCT invoice) AS invoices, count(*) AS lines,
         CAST(coalesce(sum(value), 0) AS DOUBLE) AS total_spent
  FROM scoring GROUP BY customer_id
),
metrics AS (
  SELECT customer_id, last_date, CAST(date_diff('day', last_date, (SELECT max(last_date) FROM per_customer)) AS INTEGER) AS recency_days,
         purchase_days, invoices, lines, total_spent
  FROM per_customer
)
SELECT customer_id, last_date, recency_days, purchase_days, invoices, lines, total_spent FROM metrics
