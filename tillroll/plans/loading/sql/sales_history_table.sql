-- Every sale with its week and date.
SELECT store_id, item_id, day, week, cal_date, unit_sales FROM sales
