-- Weekly store revenue, computed in full from the prices before and after the edits.
WITH old AS (SELECT store_id, week, sum(earned) AS earned FROM earnings GROUP BY ALL),
new AS (
    SELECT store_id, week, sum(unit_sales * CAST(sell_price AS DECIMAL(24, 2))) AS earned
    FROM sales LEFT JOIN edited_prices USING (store_id, item_id, week) GROUP BY ALL
)
SELECT old.store_id, old.week,
       CAST(old.earned AS DOUBLE) AS old_revenue, CAST(new.earned AS DOUBLE) AS new_revenue
FROM old JOIN new ON old.store_id IS NOT DISTINCT FROM new.store_id AND old.week = new.week
