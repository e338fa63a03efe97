WITH scans AS (
  SELECT loyalty_id, store_id, scanned, row_number() OVER () AS id
  FROM (
    SELECT loyalty_id, store_id, min(ts) AS scanned FROM receipt_lines GROUP BY loyalty_id, receipt_id, store_id
    UNION ALL
    SELECT loyalty_id, store_id, ts FROM (SELECT DISTINCT order_id, loyalty_id, store_id, ts FROM restaurant_orders) o
  ) s
  WHERE loyalty_id IS NOT NULL AND scanned IS NOT NULL
),
conflicts AS (
  SELECT DISTINCT a.id FROM scans a JOIN scans b
    ON a.loyalty_id = b.loyalty_id AND a.store_id <> b.store_id AND b.scanned BETWEEN a.scanned - INTERVAL 60 MINUTE AND a.scanned + INTERVAL 60 MINUTE
)
SELECT loyalty_id, count(*) AS scans, count(DISTINCT store_id) AS stores, count(c.id) AS conflicting_scans,
       count(c.id) / count(*) AS conflict_share, count(*) / (SELECT count(*) FROM scans) AS scan_share
FROM scans s LEFT JOIN conflicts c ON c.id = s.id
GROUP BY loyalty_id HAVING count(c.id) > 0
