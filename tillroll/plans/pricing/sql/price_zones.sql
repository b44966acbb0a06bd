-- The connected groups of stores that agree in 80% of at least 50 shared weekly prices.
WITH RECURSIVE links AS (
    SELECT a.store_id, b.store_id AS other_id
    FROM weekly_prices a JOIN weekly_prices b USING (item_id, week) GROUP BY ALL
    HAVING count(*) >= 50 AND 5 * count_if(a.sell_price = b.sell_price) >= 4 * count(*)
),
reached AS (
    SELECT store_id, store_id AS other_id FROM weekly_prices
    UNION
    SELECT reached.store_id, links.other_id
    FROM reached JOIN links ON links.store_id = reached.other_id
)
SELECT store_id, min(other_id) AS zone_id, count(*) AS zone_size FROM reached GROUP BY store_id
