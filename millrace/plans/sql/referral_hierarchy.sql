-- Referral trees walked down from the roots; with several referrers, the shortest chain,
-- then the smallest root and referrer.
WITH RECURSIVE edges AS (SELECT DISTINCT customer_id, referred_by FROM shoppers),
walk(customer_id, parent_id, root_id, depth) AS (
  SELECT customer_id, CAST(NULL AS VARCHAR), customer_id, 0 FROM edges WHERE referred_by IS NULL
  UNION ALL
  SELECT e.customer_id, e.referred_by, w.root_id, w.depth + 1 FROM edges e JOIN walk w ON e.referred_by = w.customer_id)
SELECT customer_id, parent_id, root_id, CAST(depth AS INTEGER) AS depth FROM walk
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY walk.depth, root_id, parent_id) = 1
