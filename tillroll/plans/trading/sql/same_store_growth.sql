-- Revenue against twelve months earlier, over the stores with positive revenue in both months.
WITH whole_months AS (
    SELECT month_start FROM calendar WHERE day_no <= 1913
    GROUP BY month_start HAVING count(*) = day(last_day(month_start))
),
monthly AS (
    SELECT state_id, store_id, month_start, sum(earned) AS earned
    FROM earnings SEMI JOIN whole_months USING (month_start) GROUP BY ALL HAVING sum(earned) > 0
)
SELECT this.state_id, this.month_start, count(*) AS n_stores,
       CAST(sum(this.earned) AS DOUBLE) AS revenue,
       CAST(sum(earlier.earned) AS DOUBLE) AS prior_revenue,
       revenue / prior_revenue AS growth_ratio
FROM monthly this JOIN monthly earlier
  ON earlier.state_id IS NOT DISTINCT FROM this.state_id AND earlier.store_id = this.store_id
 AND earlier.month_start = this.month_start - INTERVAL 12 MONTH
GROUP BY this.state_id, this.month_start
