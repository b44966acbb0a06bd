-- The runs of days on which every cell of a store is null.
WITH unknown_days AS (
    SELECT store_id, day_no,
           day_no - row_number() OVER (PARTITION BY store_id ORDER BY day_no) AS run
    FROM cells WHERE store_id IS NOT NULL GROUP BY store_id, day_no HAVING count(unit_sales) = 0
)
SELECT store_id, min(day_no) AS first_day, max(day_no) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days
FROM unknown_days GROUP BY store_id, run
