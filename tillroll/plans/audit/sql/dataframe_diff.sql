-- The sales of the first 100 days that one export holds more often than the other.
WITH old AS (SELECT item_id, store_id, day, unit_sales FROM sales WHERE day_no <= 100),
new AS (SELECT item_id, store_id, day, unit_sales FROM restated WHERE unit_sales > 0)
SELECT *, 'left_only' AS side, count(*) AS n_rows FROM (FROM old EXCEPT ALL FROM new) GROUP BY ALL
UNION ALL
SELECT *, 'right_only', count(*) FROM (FROM new EXCEPT ALL FROM old) GROUP BY ALL
