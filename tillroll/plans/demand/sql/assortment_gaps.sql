-- For each store, the five items with the most units in its state that it never sold.
WITH sold AS (
    SELECT state_id, store_id, item_id, sum(unit_sales) AS units FROM sales
    WHERE state_id IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
items AS (
    SELECT state_id, item_id, CAST(sum(units) AS BIGINT) AS state_units, count(*) AS n_stores
    FROM sold GROUP BY ALL
)
SELECT state_id, store_id, item_id, state_units, n_stores,
       CAST(rank() OVER (PARTITION BY state_id, store_id ORDER BY state_units DESC) AS INTEGER)
           AS gap_rank
FROM (SELECT DISTINCT state_id, store_id FROM sold) JOIN items USING (state_id)
ANTI JOIN sold USING (state_id, store_id, item_id)
QUALIFY gap_rank <= 5
