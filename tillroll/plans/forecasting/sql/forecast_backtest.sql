-- Each store's mean scaled error of three baselines from three cut-offs.
WITH history AS (
    SELECT *, units - lag(units) OVER so_far AS change,
           max(units) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS launched
    FROM series WINDOW so_far AS (PARTITION BY store_id, item_id ORDER BY day_no)
),
scaled AS (
    SELECT store_id, item_id, cutoff_day AS c, list(units ORDER BY day_no) AS u,
           avg(pow(change, 2)) FILTER (launched AND day_no <= cutoff_day) AS scale
    FROM (SELECT *, unnest([1829, 1857, 1885]) AS cutoff_day FROM history)
    GROUP BY store_id, item_id, cutoff_day HAVING scale > 0
),
errors AS (
    SELECT store_id, c, scale,
           list_avg([pow(u[c + h] - u[c - 6 + (h - 1) % 7], 2) FOR h IN range(1, 29)]) AS last_week,
           list_avg([pow(u[c + h] - list_avg(u[c - 27:c]), 2) FOR h IN range(1, 29)]) AS mean_28,
           list_avg([pow(u[c + h] - u[c + h - 364], 2) FOR h IN range(1, 29)]) AS last_year
    FROM scaled
)
SELECT store_id, c AS cutoff_day, method, count(*) AS n_series,
       avg(sqrt(error / scale)) AS mean_score
FROM errors UNPIVOT (error FOR method IN (last_week, mean_28, last_year)) GROUP BY ALL
