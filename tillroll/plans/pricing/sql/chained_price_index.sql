-- Each store's price index, chained from the geometric means of week-to-week price ratios.
WITH spans AS (
    SELECT store_id, min(week) AS first_week, max(week) AS last_week FROM weekly_prices GROUP BY ALL
),
ratios AS (
    SELECT this.store_id, this.week, this.sell_price / earlier.sell_price AS ratio
    FROM weekly_prices this JOIN weekly_prices earlier
      ON earlier.store_id = this.store_id AND earlier.item_id = this.item_id
     AND earlier.week_no = this.week_no - 1
),
links AS (
    SELECT store_id, week, count(ratio) AS n_items, coalesce(geomean(ratio), 1) AS link_ratio
    FROM spans JOIN weeks ON week BETWEEN first_week AND last_week
    LEFT JOIN ratios USING (store_id, week) GROUP BY store_id, week
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY store_id ORDER BY week) AS price_index
FROM links
