-- Every sale of the first 100 days.
SELECT item_id, store_id, day, unit_sales FROM sales WHERE day_no <= 100
