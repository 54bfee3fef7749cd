-- conflicting_reviews: reference SQL (DuckDB) over invoice_lines, invoice_csv and label_reviews.
WITH decided AS (
  SELECT review_id, regexp_replace(description, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS description, regexp_replace(proposed_label, '^[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\f\r\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS proposed_label, decision, reviewer, reviewed_at
  FROM label_reviews WHERE decision IS NOT NULL
),
views AS (SELECT description, proposed_label, reviewer, arg_max(decision, (reviewed_at, review_id)) AS decision FROM decided GROUP BY ALL)
SELECT description, proposed_label, count(*) AS reviewers, list_sort(list(DISTINCT decision)) AS decisions
FROM views GROUP BY description, proposed_label HAVING count(*) >= 2 AND count(DISTINCT decision) >= 2
