-- States of each order in seq order; a change that leaves the state as it was is left out.
WITH e AS (SELECT DISTINCT order_id, NULL::BIGINT AS seq, NULL::TIMESTAMP AS changed_at,
                  struct_pack(customer_id, seller_id, ordered_at, total, discount, freight, address, status) AS img
           FROM sales_orders
           UNION ALL
           SELECT DISTINCT order_id, seq, changed_at, CASE WHEN op <> 'DELETE' THEN struct_pack(
                    customer_id := "after".customer_id, seller_id := "after".seller_id,
                    ordered_at := "after".ordered_at, total := "after".total, discount := "after".discount,
                    freight := "after".freight, address := "after".address, status := "after".status) END
           FROM order_changes),
p AS (SELECT *, lag(img) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS old FROM e),
t AS (SELECT *, lead(seq) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS to_seq,
             count(img) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST) AS version
      FROM p WHERE img IS DISTINCT FROM old)
SELECT order_id, version, seq AS from_seq, to_seq, changed_at, img.customer_id, img.seller_id, img.ordered_at,
       img.total, img.discount, img.freight, img.address, img.status
FROM t WHERE img IS NOT NULL
