-- The spread of each item's weekly price over its stores.
SELECT item_id, week, count(*) AS n_stores, min(sell_price) AS min_price,
       median(sell_price) AS median_price, max(sell_price) AS max_price,
       first(store_id ORDER BY sell_price, store_id) AS cheapest_store_id
FROM weekly_prices GROUP BY item_id, week HAVING count(*) > 1
