-- The weekly prices five times above or below their pair's lower median.
WITH in_cents AS (
    SELECT *, CAST(sell_price AS DECIMAL(24, 2)) AS price,
           quantile_disc(price, 0.5) OVER (PARTITION BY store_id, item_id) AS usual
    FROM weekly_prices
)
SELECT store_id, item_id, week, sell_price, CAST(usual AS DOUBLE) AS usual_price,
       coalesce(units, 0) AS units,
       CAST(coalesce(units, 0) * (price - usual) AS DOUBLE) AS misstated_revenue
FROM in_cents LEFT JOIN weekly_units USING (store_id, item_id, week)
WHERE price >= 5 * usual OR 5 * price <= usual
