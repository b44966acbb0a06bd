-- Every sale of the first 100 days with its week.
SELECT day, item_id, store_id, unit_sales, week FROM sales WHERE day_no <= 100
