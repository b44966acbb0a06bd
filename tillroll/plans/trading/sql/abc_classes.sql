-- Items by their cumulative share of the chain's revenue.
WITH items AS (
    SELECT item_id, sum(earned) AS earned FROM earnings GROUP BY item_id HAVING sum(earned) > 0
),
placed AS (
    SELECT *, sum(earned) OVER () AS total, sum(earned) OVER (ORDER BY earned DESC) AS at_least,
           at_least - sum(earned) OVER (PARTITION BY earned) AS above
    FROM items
)
SELECT item_id, CAST(earned AS DOUBLE) AS revenue,
       CAST(at_least AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN 100 * above < 80 * total THEN 'A'
            WHEN 100 * above < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM placed
