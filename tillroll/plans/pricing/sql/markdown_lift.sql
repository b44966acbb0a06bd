-- The weeks priced at most 90% of the lowest of the four before, and how units responded.
WITH traded AS (
    SELECT store_id, item_id, week, week_no, sell_price, coalesce(units, 0) AS units
    FROM weekly_prices JOIN whole_weeks USING (week)
    LEFT JOIN weekly_units USING (store_id, item_id, week)
),
compared AS (
    SELECT this.store_id, this.item_id, this.week, this.sell_price,
           min(earlier.sell_price) AS prior_price, this.units, avg(earlier.units) AS prior_units
    FROM traded this JOIN traded earlier USING (store_id, item_id)
    WHERE this.week_no - earlier.week_no BETWEEN 1 AND 4 GROUP BY ALL HAVING count(*) = 4
)
SELECT *, units / nullif(prior_units, 0) AS lift
FROM compared WHERE 10 * round(sell_price * 100) <= 9 * round(prior_price * 100)
