-- Each row's units on the old days and its cells of the new days, after the winning reports.
WITH patches AS (
    SELECT store_id, item_id, map(list(day_no), list(unit_sales)) AS reported
    FROM winning_reports GROUP BY store_id, item_id
),
updated AS (
    SELECT store_id, item_id,
           [coalesce(reported[CAST(n AS INTEGER)], CASE WHEN n <= len(days) THEN days[n] ELSE 0 END)
            FOR n IN range(1, 1970)] AS days
    FROM unit_rows FULL JOIN patches USING (store_id, item_id)
)
SELECT store_id, item_id, CAST(coalesce(list_sum(days[1:1913]), 0) AS BIGINT) AS history_units,
       days[1914:1969] AS new_days
FROM updated
