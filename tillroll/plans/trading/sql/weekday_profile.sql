-- Units of each store and category by weekday, against the mean over all days.
SELECT store_id, cat_id, CAST(isodow(cal_date) AS INTEGER) AS weekday_no,
       CAST(sum(greatest(unit_sales, 0)) AS BIGINT) AS units,
       units / count(DISTINCT day_no) / (sum(units) OVER whole_group / 1913) AS weekday_index
FROM cells GROUP BY store_id, cat_id, weekday_no
WINDOW whole_group AS (PARTITION BY store_id, cat_id)
QUALIFY sum(units) OVER whole_group > 0
