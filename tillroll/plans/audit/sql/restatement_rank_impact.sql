-- Each store's 100-day revenue and rank under both exports.
WITH old AS (
    SELECT store_id, sum(earned) AS revenue, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS place
    FROM earnings WHERE day_no <= 100 GROUP BY store_id
),
new AS (
    SELECT store_id, sum(unit_sales * exact_price) AS revenue,
           rank() OVER (ORDER BY revenue DESC NULLS LAST) AS place
    FROM restated LEFT JOIN prices USING (store_id, item_id, week)
    WHERE unit_sales > 0 GROUP BY store_id
)
SELECT coalesce(old.store_id, new.store_id) AS store_id,
       CAST(old.revenue AS DOUBLE) AS old_revenue, CAST(old.place AS INTEGER) AS old_rank,
       CAST(new.revenue AS DOUBLE) AS new_revenue, CAST(new.place AS INTEGER) AS new_rank
FROM old FULL JOIN new ON old.store_id IS NOT DISTINCT FROM new.store_id
