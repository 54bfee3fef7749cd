-- monthly_active_customers: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
WITH src AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, CAST(price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(20,0)) AS value
  FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false) AND customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS month FROM src GROUP BY customer_id),
newc AS (SELECT month, count(*) AS new_customers FROM firsts GROUP BY month)
SELECT s.month, count(DISTINCT s.customer_id) AS active_customers, coalesce(max(n.new_customers), 0) AS new_customers,
       count(*) AS lines, CAST(coalesce(sum(s.value), 0) AS DOUBLE) AS revenue
FROM src s LEFT JOIN newc n ON s.month = n.month GROUP BY s.month
