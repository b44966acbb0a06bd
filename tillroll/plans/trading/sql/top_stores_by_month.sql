-- Each month's five top stores, with their rank a month earlier.
WITH ranked AS (
    SELECT month_start, store_id, CAST(sum(earned) AS DOUBLE) AS revenue,
           CAST(rank() OVER (PARTITION BY month_start ORDER BY revenue DESC NULLS LAST) AS INTEGER)
               AS store_rank
    FROM earnings GROUP BY month_start, store_id
)
SELECT this.*, earlier.store_rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.store_id IS NOT DISTINCT FROM this.store_id
 AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WHERE this.store_rank <= 5
