-- The entered prices that at least double or halve the pair's previous entry.
SELECT change_id, store_id, item_id, sell_price, lag(change_id) OVER history AS previous_change_id,
       lag(sell_price) OVER history AS previous_price
FROM (SELECT DISTINCT * FROM price_changes)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND change_kind = 'set' AND sell_price > 0
WINDOW history AS (PARTITION BY store_id, item_id ORDER BY changed_at, change_id)
QUALIFY sell_price >= 2 * previous_price OR 2 * sell_price <= previous_price
