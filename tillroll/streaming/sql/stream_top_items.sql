-- Each store's two items with the most net units from winning reports, by week.
SELECT store_id, week, item_id, CAST(sum(unit_sales) AS BIGINT) AS units,
       CAST(rank() OVER (PARTITION BY store_id, week ORDER BY units DESC) AS INTEGER) AS item_rank
FROM winning_reports GROUP BY store_id, week, item_id QUALIFY item_rank <= 2
