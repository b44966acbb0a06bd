-- Each store's weekly units and revenue, with the week before and the running total.
WITH lines AS (
    SELECT store_id, week, week_no, unit_sales FROM sales
    UNION ALL BY NAME SELECT store_id, week, week_no, earned FROM earnings
),
weekly AS (
    SELECT store_id, week, week_no, sum(unit_sales) AS units, sum(earned) AS earned
    FROM lines GROUP BY ALL
)
SELECT this.store_id, this.week, CAST(this.units AS BIGINT) AS units,
       CAST(this.earned AS DOUBLE) AS revenue, CAST(earlier.earned AS DOUBLE) AS previous_revenue,
       CAST(sum(this.earned) OVER (PARTITION BY this.store_id ORDER BY this.week) AS DOUBLE)
           AS running_revenue
FROM weekly this LEFT JOIN weekly earlier
  ON earlier.store_id IS NOT DISTINCT FROM this.store_id AND earlier.week_no = this.week_no - 1
