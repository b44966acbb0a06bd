-- Repeated price keys, and the revenue beyond pricing each sale once at the highest price.
SELECT store_id, item_id, week, count(*) AS n_rows, count(DISTINCT sell_price) AS n_prices,
       min(sell_price) AS min_price, max(sell_price) AS max_price, coalesce(max(units), 0) AS units,
       CAST(coalesce(max(units), 0) * (sum(exact_price) - max(exact_price)) AS DOUBLE)
           AS excess_revenue
FROM prices LEFT JOIN weekly_units USING (store_id, item_id, week)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND week IS NOT NULL AND sell_price IS NOT NULL
GROUP BY store_id, item_id, week HAVING count(*) > 1
