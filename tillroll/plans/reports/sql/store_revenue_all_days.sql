-- Every store's sales, revenue and rank over all days.
WITH sold AS (
    SELECT store_id, count(*) AS n_sales, CAST(sum(unit_sales) AS BIGINT) AS units
    FROM sales GROUP BY store_id
),
revenue AS (SELECT store_id, sum(earned) AS earned FROM earnings GROUP BY store_id)
SELECT sold.*, CAST(earned AS DOUBLE) AS store_revenue,
       CAST(rank() OVER (ORDER BY earned DESC NULLS LAST) AS INTEGER) AS store_rank
FROM sold JOIN revenue ON sold.store_id IS NOT DISTINCT FROM revenue.store_id
