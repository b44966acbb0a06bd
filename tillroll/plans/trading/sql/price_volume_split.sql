-- Each store's revenue change between the last two 52-week periods, by cause.
WITH items AS (
    SELECT store_id, item_id,
           CAST(sum(earned) FILTER (day_no <= 1549) AS DOUBLE) AS r0,
           CAST(sum(earned) FILTER (day_no >= 1550) AS DOUBLE) AS r1,
           sum(unit_sales) FILTER (day_no <= 1549) AS u0,
           sum(unit_sales) FILTER (day_no >= 1550) AS u1
    FROM earnings WHERE earned IS NOT NULL AND day_no >= 1186 GROUP BY ALL
),
stores AS (
    SELECT store_id, sum(r0) AS base_revenue, sum(r1) AS current_revenue,
           sum(r0) FILTER (r1 IS NULL) AS dropped_revenue,
           sum(r1) FILTER (r0 IS NULL) AS new_revenue,
           sum((u1 - u0) * r0 / u0) AS volume_effect, sum(r1 - u1 * r0 / u0) AS price_effect
    FROM items GROUP BY store_id
)
SELECT store_id,
       CASE WHEN abs(COLUMNS('_(?:revenue|effect)')) > 1e-6
            THEN COLUMNS('_(?:revenue|effect)') ELSE 0 END
FROM stores
