-- Simple exponential smoothing from each series' first sale, with the best of five alphas.
WITH launched AS (
    SELECT * FROM series
    QUALIFY max(units) OVER (PARTITION BY store_id, item_id ORDER BY day_no) > 0
),
histories AS (
    SELECT store_id, item_id, list(CAST([units, 0] AS DOUBLE[]) ORDER BY day_no) AS history,
           CAST(unnest([0.05, 0.1, 0.2, 0.3, 0.5]) AS DOUBLE) AS alpha
    FROM launched GROUP BY store_id, item_id
),
fits AS (
    -- The state is [level, sum of squared errors].
    SELECT store_id, item_id, alpha, list_reduce(history, lambda s, x:
        [s[1] + alpha * (x[1] - s[1]), s[2] + (x[1] - s[1]) * (x[1] - s[1])]) AS state
    FROM histories
),
near_best AS (
    FROM fits QUALIFY state[2] <= min(state[2]) OVER (PARTITION BY store_id, item_id) * (1 + 1e-9)
)
SELECT store_id, item_id, alpha, state[2] AS squared_error,
       CASE WHEN state[1] < 1e-9 THEN 0 ELSE state[1] END AS daily_forecast
FROM near_best QUALIFY alpha = min(alpha) OVER (PARTITION BY store_id, item_id)
