-- The prices up to the week of day 100.
SELECT store_id, item_id, week, sell_price FROM prices
WHERE week <= (SELECT week FROM calendar WHERE day = 'd_100')
