-- Every store's revenue in the first 100 days.
SELECT store_id, CAST(sum(earned) AS DOUBLE) AS store_revenue
FROM earnings WHERE day_no <= 100 GROUP BY store_id
