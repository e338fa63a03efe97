WITH el AS (
  SELECT l.receipt_id, l.ts, l.product_id, p.family, p.price, p.size_class
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
anc AS (SELECT receipt_id, min(ts) AS anchor_ts FROM el WHERE size_class = 'LARGE' GROUP BY receipt_id),
hits AS (
  SELECT DISTINCT e.receipt_id FROM el e JOIN anc a ON e.receipt_id = a.receipt_id
  WHERE e.size_class = 'SMALL' AND (epoch_us(e.ts) // 1000000) - (epoch_us(a.anchor_ts) // 1000000) BETWEEN 0 AND 7200
),
sizes AS (SELECT receipt_id, count(DISTINCT product_id) AS n FROM el GROUP BY receipt_id),
pairs AS (
  SELECT receipt_id, family, max(price) AS price FROM el WHERE size_class = 'LARGE' GROUP BY receipt_id, family
),
banded AS (
  SELECT p.family AS anchor_family,
         CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 5 THEN '4-5' ELSE '6+' END AS size_band,
         CASE WHEN price < 1000 THEN 'under 1000' WHEN price < 5000 THEN '1000 to under 5000' ELSE '5000 and over' END AS price_band,
         CAST(p.receipt_id IN (FROM hits) AS BIGINT) AS attached
  FROM pairs p JOIN sizes s ON p.receipt_id = s.receipt_id
),
bands AS (
  SELECT anchor_family, size_band, price_band, count(*) AS anchor_receipts, CAST(sum(attached) AS BIGINT) AS attached_receipts
  FROM banded GROUP BY ALL
)
SELECT *, attached_receipts / anchor_receipts AS attach_rate,
       sum(attached_receipts) OVER (PARTITION BY size_band, price_band) / sum(anchor_receipts) OVER (PARTITION BY size_band, price_band) AS band_attach_rate
FROM bands
