-- The exact discrete percentiles of the values that each store's sales earned.
SELECT store_id, count(*) AS n_values, CAST(quantile_disc(earned, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(earned, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_disc(earned, 0.99) AS DOUBLE) AS p99
FROM earnings WHERE earned IS NOT NULL GROUP BY store_id
