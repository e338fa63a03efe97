WITH el AS (
  SELECT l.*, p.family, CAST(l.ts AS DATE) AS date, p.size_class = 'LARGE' AS is_anchor, p.size_class = 'SMALL' AS is_addon
  FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
),
dated AS (
  SELECT family, start, type, upper(trim(family)) AS f,
         CASE WHEN regexp_full_match(start, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN TRY_CAST(replace(start, '/', '-') AS DATE) END AS s,
         CASE WHEN "end" IS NULL THEN DATE '9999-12-31'
              WHEN regexp_full_match("end", '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN TRY_CAST(replace("end", '/', '-') AS DATE) END AS e
  FROM campaigns
),
valid AS (SELECT family, start, type, f, least(s, e) AS s, greatest(s, e) AS e FROM dated WHERE s IS NOT NULL AND e IS NOT NULL),
periods AS (
  SELECT DISTINCT b.store_id, v.f, v.s, v.e
  FROM valid v JOIN campaign_stores b ON b.family = v.family AND b.start = v.start AND b.type = v.type
),
anc AS (SELECT receipt_id, min(ts) AS anchor_ts FROM el WHERE is_anchor GROUP BY receipt_id),
hits AS (
  SELECT DISTINCT e.receipt_id, e.family FROM el e JOIN anc a ON e.receipt_id = a.receipt_id
  WHERE e.is_addon AND (epoch_us(e.ts) // 1000000) - (epoch_us(a.anchor_ts) // 1000000) BETWEEN 0 AND 7200
),
visits AS (
  SELECT receipt_id, store_id, date, coalesce(bool_or(is_anchor), false) AS anchor FROM el WHERE date IS NOT NULL GROUP BY ALL
),
own AS (SELECT DISTINCT receipt_id, store_id, date, family FROM el WHERE is_addon AND date IS NOT NULL),
v AS (
  SELECT f.f, v.anchor,
         EXISTS (SELECT 1 FROM periods p WHERE p.store_id = v.store_id AND p.f = f.f AND v.date BETWEEN p.s AND p.e) AS covered,
         h.receipt_id IS NOT NULL AS hit, o.receipt_id IS NOT NULL AS has
  FROM visits v CROSS JOIN (SELECT DISTINCT f FROM valid) f
  LEFT JOIN hits h ON h.receipt_id = v.receipt_id AND h.family = f.f
  LEFT JOIN own o ON o.receipt_id = v.receipt_id AND o.store_id = v.store_id AND o.date = v.date AND o.family = f.f
),
sides AS (
  SELECT f, covered, count(*) FILTER (anchor) AS anchors,
         count(*) FILTER (anchor AND hit) / nullif(count(*) FILTER (anchor), 0) AS rate,
         (count(*) FILTER (anchor AND has) / nullif(count(*) FILTER (anchor), 0)) / nullif(count(*) FILTER (has) / count(*), 0) AS lift
  FROM v GROUP BY f, covered
)
SELECT f.f AS family, coalesce(c.anchors, 0) AS campaign_anchor_visits, c.rate AS campaign_attach_rate, c.lift AS campaign_lift,
       coalesce(o.anchors, 0) AS other_anchor_visits, o.rate AS other_attach_rate, o.lift AS other_lift,
       c.rate / nullif(o.rate, 0) AS attach_uplift
FROM (SELECT DISTINCT f FROM valid) f
LEFT JOIN sides c ON c.f = f.f AND c.covered LEFT JOIN sides o ON o.f = f.f AND NOT o.covered
