-- rfm_score_matrix: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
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
),
scores AS (
  SELECT customer_id, recency_days, purchase_days, total_spent,
         CASE WHEN recency_days > -1 AND recency_days <= 30 THEN 4 WHEN recency_days > 30 AND recency_days <= 90 THEN 3 WHEN recency_days > 90 AND recency_days <= 360 THEN 2 WHEN recency_days > 360 AND recency_days <= 800 THEN 1 END AS r,
         CASE WHEN purchase_days > -1 AND purchase_days <= 3 THEN 1 WHEN purchase_days > 3 AND purchase_days <= 8 THEN 2 WHEN purchase_days > 8 AND purchase_days <= 35 THEN 3 WHEN purchase_days > 35 AND purchase_days <= 300 THEN 4 END AS f,
         CASE WHEN total_spent > -1 AND total_spent <= 1000 THEN 1 WHEN total_spent > 1000 AND total_spent <= 10000 THEN 2 WHEN total_spent > 10000 AND total_spent <= 100000 THEN 3 WHEN total_spent > 100000 AND total_spent <= 1000000 THEN 4 END AS m
  FROM metrics
),
segments AS (
  SELECT customer_id, recency_days, r AS r_score, purchase_days, f AS f_score, total_spent, m AS m_score,
         CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score,
         CASE WHEN r = 4 AND f = 4 AND m = 4 THEN 'Best Customers'      WHEN m = 4 THEN 'Big Spenders' WHEN f = 4 THEN 'Frequent Shoppers' WHEN r = 4 THEN 'Recent Customers'      WHEN r = 1 AND f = 1 AND m = 1 THEN 'Worst Customers'      WHEN m = 1 THEN 'Small Spenders' WHEN f = 1 THEN 'Infrequent Shoppers' WHEN r = 1 THEN 'Lost Customers'      WHEN r + f + m BETWEEN 10 AND 13 THEN 'Good Customers' WHEN r + f + m BETWEEN 7 AND 9 THEN 'Average Customers'      ELSE 'Bad Customers' END AS segment
  FROM scores
),
grid AS (SELECT r, f, m FROM range(1, 5) t1(r), range(1, 5) t2(f), range(1, 5) t3(m)),
named AS (SELECT CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score, CASE WHEN r = 4 AND f = 4 AND m = 4 THEN 'Best Customers'      WHEN m = 4 THEN 'Big Spenders' WHEN f = 4 THEN 'Frequent Shoppers' WHEN r = 4 THEN 'Recent Customers'      WHEN r = 1 AND f = 1 AND m = 1 THEN 'Worst Customers'      WHEN m = 1 THEN 'Small Spenders' WHEN f = 1 THEN 'Infrequent Shoppers' WHEN r = 1 THEN 'Lost Customers'      WHEN r + f + m BETWEEN 10 AND 13 THEN 'Good Customers' WHEN r + f + m BETWEEN 7 AND 9 THEN 'Average Customers'      ELSE 'Bad Customers' END AS segment FROM grid)
SELECT g.rfm_score, g.segment, count(s.customer_id) AS customers, CAST(coalesce(sum(CAST(s.total_spent AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_spent
FROM named g LEFT JOIN segments s ON s.rfm_score = g.rfm_score GROUP BY g.rfm_score, g.segment
