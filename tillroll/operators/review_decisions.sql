-- review_decisions: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
WITH decided AS (
  SELECT review_id, regexp_replace(description, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS description, regexp_replace(proposed_label, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS proposed_label, decision, reviewer, reviewed_at
  FROM label_reviews WHERE decision IS NOT NULL
)
SELECT description, proposed_label, arg_max(decision, (reviewed_at, review_id)) AS decision, arg_max(reviewer, (reviewed_at, review_id)) AS reviewer,
       max(reviewed_at) AS reviewed_at, arg_max(review_id, (reviewed_at, review_id)) AS review_id, count(*) AS reviews
FROM decided GROUP BY description, proposed_label
