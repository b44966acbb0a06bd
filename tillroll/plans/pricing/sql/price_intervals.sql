-- The runs of consecutive weeks with one price.
WITH marked AS (
    SELECT *, (lag(week_no) OVER history, lag(sell_price) OVER history)
              IS DISTINCT FROM (week_no - 1, sell_price) AS starts
    FROM weekly_prices WINDOW history AS (PARTITION BY store_id, item_id ORDER BY week)
),
runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY store_id, item_id ORDER BY week) AS run
    FROM marked
)
SELECT store_id, item_id, min(week) AS first_week, max(week) AS last_week,
       CAST(count(*) AS INTEGER) AS n_weeks, max(sell_price) AS sell_price
FROM runs GROUP BY store_id, item_id, run
