-- Each series' best 100 consecutive days, and its first 100.
WITH spans AS (
    SELECT store_id, item_id, day_no AS start_day, CAST(sum(units) OVER (
        PARTITION BY store_id, item_id ORDER BY day_no ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
    ) AS BIGINT) AS units
    FROM series QUALIFY day_no <= 1814
)
SELECT store_id, item_id, first(start_day ORDER BY units DESC, start_day) AS start_day,
       max(units) AS peak_units, max(units) FILTER (start_day = 1) AS first_units
FROM spans GROUP BY store_id, item_id HAVING max(units) > 0
