-- canonical_labels: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
WITH norm AS (
  SELECT regexp_replace(invoice, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS invoice,
         upper(regexp_replace(stock_code, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS stock_code,
         replace(replace(replace(replace(replace(replace(regexp_replace(description, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g'), 'x40cm', 'X40CM'), 'x45cm', 'X45CM'), 'x30CM', 'X30CM'), 'x30cm', 'X30CM'), 'TRADITIONAl', 'TRADITIONAL'), 'No', 'NO') AS description,
         regexp_replace(description, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS orig_description,
         quantity, invoice_ts, price, customer_id,
         regexp_replace(country, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS country,
         coalesce(contains(invoice, 'C'), false) AS is_cancelled
  FROM invoice_lines
),
w1 AS (
  SELECT stock_code, description, sum(quantity) AS weight, count(*) AS lines
  FROM norm WHERE description IS NOT NULL GROUP BY stock_code, description
),
c1 AS (
  SELECT *, count(*) OVER (PARTITION BY stock_code) AS n_labels,
            max(weight) OVER (PARTITION BY stock_code) AS top
  FROM w1
),
win1 AS (
  SELECT stock_code, min(description) AS winner, count(*) AS tied
  FROM c1 WHERE n_labels >= 2 AND weight = top AND (description <> 'S/16 VINTAGE IVORY CUTLERY' AND NOT (stock_code = '35598C' AND description = 'found'))
  GROUP BY stock_code
),
p1 AS (
  SELECT c1.stock_code, c1.description, c1.weight, c1.lines,
         CASE WHEN contains(c1.description, 'check') AND win1.winner IS NOT NULL
              THEN win1.winner ELSE c1.description END AS label1
  FROM c1 LEFT JOIN win1 ON c1.stock_code = win1.stock_code
),
w2 AS (SELECT stock_code, label1, sum(weight) AS weight FROM p1 GROUP BY stock_code, label1),
c2 AS (
  SELECT *, count(*) OVER (PARTITION BY stock_code) AS n_labels,
            max(weight) OVER (PARTITION BY stock_code) AS top
  FROM w2
),
win2 AS (
  SELECT stock_code, min(label1) AS winner, count(*) AS tied
  FROM c2 WHERE n_labels >= 2 AND weight = top AND (label1 <> 'S/16 VINTAGE IVORY CUTLERY' AND NOT (stock_code = '35598C' AND label1 = 'found'))
  GROUP BY stock_code
),
notes AS (
  SELECT DISTINCT label1 AS note FROM c2 WHERE n_labels >= 2 AND NOT (label1 = upper(label1) AND label1 <> lower(label1))
),
resolved AS (
  SELECT p1.stock_code, p1.description,
         CASE WHEN p1.stock_code = '84968B' THEN 'SET OF 16 VINTAGE IVORY CUTLERY'
              ELSE coalesce(win2.winner, p1.label1) END AS final_description,
         notes.note IS NOT NULL AS has_issue,
         CASE WHEN notes.note IS NOT NULL THEN CASE WHEN contains(lower(notes.note), 'wrongly') OR contains(lower(notes.note), 'mix up') THEN 'Mix up' WHEN contains(lower(notes.note), 'lost') OR contains(lower(notes.note), 'missing') THEN 'Missing from order' WHEN contains(lower(notes.note), 'entry') OR contains(lower(notes.note), 'error') THEN 'Wrong Entry' WHEN contains(lower(notes.note), 'dotcom') OR contains(lower(notes.note), 'ebay') OR contains(lower(notes.note), 'amazon') THEN 'Online (?)' WHEN contains(lower(notes.note), 'credit') OR contains(lower(notes.note), 'incorrect') OR contains(lower(notes.note), 'wrong') THEN 'Wrong Item' WHEN contains(lower(notes.note), 'damage') OR contains(lower(notes.note), 'dirty') OR contains(lower(notes.note), 'throw') OR contains(lower(notes.note), 'wet') OR contains(lower(notes.note), 'discolour') OR contains(lower(notes.note), 'faulty') OR contains(lower(notes.note), 'mouldy') OR contains(lower(notes.note), 'unsale') OR contains(lower(notes.note), 'crush') OR contains(lower(notes.note), 'crack') OR contains(lower(notes.note), 'broke') OR contains(lower(notes.note), 'damges') OR contains(lower(notes.note), 'rust') THEN 'Damaged' ELSE 'Unclassified' END END AS issue_category
  FROM p1 LEFT JOIN win2 ON p1.stock_code = win2.stock_code
          LEFT JOIN notes ON notes.note = p1.label1
)
SELECT c.stock_code, w.winner AS canonical_label, CAST(max(c.top) AS BIGINT) AS weight, CAST(max(c.n_labels) - 1 AS INTEGER) AS replaced_labels FROM c2 c JOIN win2 w ON c.stock_code = w.stock_code GROUP BY c.stock_code, w.winner
