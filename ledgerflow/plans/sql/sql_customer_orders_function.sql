-- [total, count] of the single stored trade name containing each stored name, over 2023.
WITH o AS (SELECT DISTINCT * FROM sales_orders WHERE ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'),
per AS (SELECT c.trade_name, sum(o.total) AS t, count(*) AS n
        FROM o JOIN customer_accounts c ON o.customer_id = c.customer_id
        WHERE c.trade_name IS NOT NULL GROUP BY c.trade_name),
names AS (SELECT DISTINCT trade_name FROM customer_accounts WHERE trade_name IS NOT NULL),
hits AS (SELECT n.trade_name AS probe, p.t, p.n
         FROM names n JOIN per p ON upper(p.trade_name) LIKE '%' || upper(n.trade_name) || '%')
SELECT probe AS trade_name, [CAST(max(t) AS DECIMAL(18,2)), CAST(max(n) AS DECIMAL(18,2))] AS result
FROM hits GROUP BY probe HAVING count(*) = 1
