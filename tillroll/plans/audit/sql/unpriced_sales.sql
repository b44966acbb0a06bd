-- The sales without a price, by store, item and reason.
WITH unpriced AS (
    SELECT *, CASE
        WHEN store_id IS NULL OR item_id IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM prices p WHERE p.store_id = s.store_id AND p.item_id = s.item_id)
            THEN 'pair_unknown'
        WHEN NOT EXISTS (FROM prices p WHERE p.store_id = s.store_id AND p.item_id = s.item_id
                                         AND p.week = s.week) THEN 'week_missing'
        ELSE 'price_null' END AS reason
    FROM sales s
    ANTI JOIN (FROM prices WHERE sell_price IS NOT NULL) USING (store_id, item_id, week)
)
SELECT store_id, item_id, reason, count(*) AS n_sales, CAST(sum(unit_sales) AS BIGINT) AS units,
       min(week) AS first_week, max(week) AS last_week
FROM unpriced GROUP BY ALL
