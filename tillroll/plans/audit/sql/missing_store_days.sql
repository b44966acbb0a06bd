-- The runs of feed days on which a trading store sent nothing.
WITH trading AS (SELECT DISTINCT store_id FROM sales WHERE day_no >= 1886 AND store_id IS NOT NULL),
expected AS (SELECT store_id, CAST(unnest(range(1914, 1970)) AS INTEGER) AS day_no FROM trading),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY store_id ORDER BY day_no) AS run
    FROM expected ANTI JOIN reports USING (store_id, day_no)
)
SELECT store_id, min(day_no) AS first_day, max(day_no) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY store_id, run
