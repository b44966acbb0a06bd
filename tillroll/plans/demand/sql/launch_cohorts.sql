-- Series by launch quarter and 28-day period of age.
WITH launches AS (
    SELECT store_id, item_id, min(day_no) AS launch,
           CAST(date_trunc('quarter', min(cal_date)) AS DATE) AS cohort_start
    FROM sales GROUP BY store_id, item_id HAVING launch > 28
),
periods AS (
    SELECT store_id, item_id, cohort_start, (day_no - launch) // 28 AS age_period,
           sum(units) AS units
    FROM series JOIN launches USING (store_id, item_id)
    WHERE day_no >= launch GROUP BY ALL HAVING count(*) = 28
)
SELECT cohort_start, age_period, count(*) AS n_series, count(*) FILTER (units > 0) AS n_selling,
       CAST(sum(units) AS BIGINT) AS units
FROM periods GROUP BY cohort_start, age_period
