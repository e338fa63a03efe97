WITH el AS (
  SELECT DISTINCT l.receipt_id, l.product_id FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
sold AS (SELECT product_id, count(*) AS receipts FROM el GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS receipts_together
  FROM el a JOIN el b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
),
ranked AS (
  SELECT p.*, s.receipts, o.receipts AS other_receipts,
         CAST(row_number() OVER (PARTITION BY p.product_id
                                 ORDER BY receipts_together DESC, o.receipts, p.other_product_id) AS INT) AS rank
  FROM pairs p JOIN sold s ON s.product_id = p.product_id JOIN sold o ON o.product_id = p.other_product_id
)
SELECT product_id, rank, other_product_id, receipts_together, receipts_together / receipts AS confidence,
       (receipts_together / receipts) / (other_receipts / (SELECT count(DISTINCT receipt_id) FROM el)) AS lift
FROM ranked WHERE rank <= 10
