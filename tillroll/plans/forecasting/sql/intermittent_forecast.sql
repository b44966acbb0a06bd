-- Croston's smoothed size and interval, from each series' second sale on.
WITH later_sales AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY store_id, item_id ORDER BY day_no) AS waited
    FROM series WHERE units > 0 QUALIFY waited IS NOT NULL
)
SELECT store_id, item_id,
       list_reduce(list(CAST(units AS DOUBLE) ORDER BY day_no), lambda s, x: 0.9 * s + 0.1 * x)
           AS smoothed_size,
       list_reduce(list(CAST(waited AS DOUBLE) ORDER BY day_no), lambda s, x: 0.9 * s + 0.1 * x)
           AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_forecast
FROM later_sales GROUP BY store_id, item_id
