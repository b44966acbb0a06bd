-- Each store's net daily units with trailing means.
WITH daily AS (
    SELECT store_id, day_no, CAST(coalesce(sum(unit_sales), 0) AS BIGINT) AS units
    FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN day_no >= 7 THEN avg(units) OVER (history ROWS 6 PRECEDING) END AS mean_7,
       CASE WHEN day_no >= 28 THEN avg(units) OVER (history ROWS 27 PRECEDING) END AS mean_28
FROM daily WINDOW history AS (PARTITION BY store_id ORDER BY day_no)
