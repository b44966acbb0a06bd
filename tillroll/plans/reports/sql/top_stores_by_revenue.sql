-- The five stores with the most revenue in the first 100 days. In CSV an empty id is null.
SELECT nullif(store_id, '') AS store_id,
       CAST(sum(earned) FILTER (store_id <> '' AND item_id <> '') AS DOUBLE) AS store_revenue,
       CAST(rank() OVER (ORDER BY store_revenue DESC NULLS LAST) AS INTEGER) AS store_rank
FROM earnings WHERE day_no <= 100 GROUP BY nullif(store_id, '')
QUALIFY store_rank <= 5
