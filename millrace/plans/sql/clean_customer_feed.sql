-- Staged customer feed.
WITH trimmed AS (
  SELECT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, regexp_replace(state, '^\s+|\s+$', '', 'g') AS state,
         regexp_replace(join_date, '^\s+|\s+$', '', 'g') AS j, loyalty_points, regexp_replace(mobile, '^\s+|\s+$', '', 'g') AS mobile, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email FROM customer_feed
), staged AS (
  SELECT DISTINCT customer_id, upper(name) AS name, (upper(left(city, 1)) || lower(substr(city, 2))) AS city,
         CASE WHEN upper(state) = 'NA' THEN state ELSE (upper(left(state, 1)) || lower(substr(state, 2))) END AS state,
         upper(strftime(CAST(CASE WHEN regexp_matches(j, '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime(j, '%m/%d/%Y') IS NOT NULL THEN try_strptime(j, '%m/%d/%Y')
          WHEN regexp_matches(j, '^\d{4}-\d{1,2}-\d{1,2}$') AND try_strptime(j, '%Y-%m-%d') IS NOT NULL THEN try_strptime(j, '%Y-%m-%d')
          WHEN regexp_matches(j, '^\d{1,2}-\d{1,2}-\d{4}$') AND try_strptime(j, '%d-%m-%Y') IS NOT NULL THEN try_strptime(j, '%d-%m-%Y')
          WHEN regexp_matches(j, '^\d{8}$') THEN try_strptime(j, '%d%m%Y') END AS DATE), '%d-%b-%Y')) AS join_date, loyalty_points, mobile, lower(email) AS email
  FROM trimmed
)
SELECT * FROM staged
