-- Every customer id and which of three systems know it.
WITH ids AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM shop_orders UNION SELECT customer_id FROM ad_engagements)
SELECT customer_id, customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS in_shoppers,
       customer_id IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL) AS in_orders,
       customer_id IN (SELECT customer_id FROM ad_engagements WHERE customer_id IS NOT NULL) AS in_ads
FROM ids WHERE customer_id IS NOT NULL
