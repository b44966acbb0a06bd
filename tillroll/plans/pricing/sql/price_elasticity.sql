-- Each item's slope of log units on log price, after taking out each store's means.
WITH centred AS (
    SELECT store_id, item_id, ln(sell_price) - avg(ln(sell_price)) OVER pair AS x,
           ln(units) - avg(ln(units)) OVER pair AS y,
           sell_price > min(sell_price) OVER pair AS varies
    FROM weekly_prices JOIN whole_weeks USING (week)
    JOIN weekly_units USING (store_id, item_id, week)
    WINDOW pair AS (PARTITION BY store_id, item_id)
)
SELECT item_id, count(*) AS n_observations, count(DISTINCT store_id) AS n_stores,
       CASE WHEN abs(sum(x * y) / sum(x * x)) > 1e-9 THEN sum(x * y) / sum(x * x) ELSE 0 END
           AS elasticity
FROM centred GROUP BY item_id HAVING count(*) >= 30 AND bool_or(varies)
