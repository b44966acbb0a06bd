-- Every sale of the first 100 days with each price row that matches it.
SELECT store_id, item_id, week, day, unit_sales, sell_price FROM earnings WHERE day_no <= 100
