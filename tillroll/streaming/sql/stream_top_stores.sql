-- The five stores with the most revenue from winning reports.
SELECT store_id, CAST(sum(unit_sales * exact_price) AS DOUBLE) AS store_revenue,
       CAST(rank() OVER (ORDER BY store_revenue DESC NULLS LAST) AS INTEGER) AS store_rank
FROM winning_reports LEFT JOIN prices USING (store_id, item_id, week)
WHERE unit_sales > 0 GROUP BY store_id QUALIFY store_rank <= 5
