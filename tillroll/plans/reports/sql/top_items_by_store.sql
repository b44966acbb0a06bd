-- Each store's two rows with the most units in the first 100 days. In CSV an empty id is null.
WITH totals AS (
    SELECT nullif(store_id, '') AS store_id, nullif(item_id, '') AS item_id,
           CASE WHEN list_count(days[1:100]) = 100 THEN list_sum(days[1:100]) END AS total
    FROM unit_rows
)
SELECT store_id, item_id, CAST(total AS INTEGER) AS sum_n_days_item_sales,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY total DESC NULLS LAST) AS INTEGER)
           AS item_rank
FROM totals QUALIFY item_rank <= 2
