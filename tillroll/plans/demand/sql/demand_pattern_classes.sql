-- Each series' class by its mean interval between sales and the variation of their sizes.
WITH sums AS (
    SELECT store_id, item_id, count(*) FILTER (units > 0) AS n, sum(units) AS total,
           n * sum(CAST(units AS HUGEINT) * units) - total * total AS spread,
           max(day_no) FILTER (units > 0) - min(day_no) FILTER (units > 0) AS span
    FROM series GROUP BY store_id, item_id
)
SELECT store_id, item_id, CAST(n AS INTEGER) AS selling_days,
       CASE WHEN n > 1 THEN span / (n - 1) END AS mean_interval,
       CASE WHEN n > 1 THEN spread / (total * total) END AS cv2,
       CASE WHEN n < 2 THEN 'too_few'
            WHEN 100 * span < 132 * (n - 1) AND 100 * spread < 49 * total * total THEN 'smooth'
            WHEN 100 * span < 132 * (n - 1) THEN 'erratic'
            WHEN 100 * spread < 49 * total * total THEN 'intermittent'
            ELSE 'lumpy' END AS demand_class
FROM sums
