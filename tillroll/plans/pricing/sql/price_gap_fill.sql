-- The unpriced weeks between a pair's first and last price, with the last price before them.
WITH spans AS (
    SELECT store_id, item_id, min(week) AS first_week, max(week) AS last_week
    FROM weekly_prices GROUP BY ALL
),
expected AS (SELECT * FROM spans JOIN weeks ON week BETWEEN first_week AND last_week)
SELECT e.store_id, e.item_id, e.week, p.week AS source_week, p.sell_price,
       e.week_no - p.week_no AS weeks_stale
FROM expected e ASOF JOIN weekly_prices p
  ON e.store_id = p.store_id AND e.item_id = p.item_id AND e.week >= p.week
WHERE weeks_stale > 0
