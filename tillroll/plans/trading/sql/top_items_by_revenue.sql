-- Each store's two top items by revenue, with their share of the store's revenue.
SELECT store_id, item_id, CAST(sum(earned) AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY revenue DESC) AS INTEGER) AS item_rank,
       revenue / nullif(sum(sum(earned)) OVER (PARTITION BY store_id), 0) AS revenue_share
FROM earnings WHERE earned IS NOT NULL GROUP BY store_id, item_id
QUALIFY item_rank <= 2
