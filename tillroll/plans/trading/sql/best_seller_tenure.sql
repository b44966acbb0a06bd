-- The weeks in which a series was among its store's two best sellers, and its longest streak.
WITH leaders AS (
    SELECT * FROM weekly_units JOIN weeks USING (week)
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY store_id, week ORDER BY units DESC) <= 2
),
runs AS (
    SELECT *, week_no - row_number() OVER (PARTITION BY store_id, item_id ORDER BY week) AS run
    FROM leaders
),
streaks AS (SELECT *, count(*) OVER (PARTITION BY store_id, item_id, run) AS streak FROM runs)
SELECT store_id, item_id, CAST(count(*) AS INTEGER) AS n_weeks, min(week) AS first_week,
       max(week) AS last_week, CAST(max(streak) AS INTEGER) AS longest_streak
FROM streaks GROUP BY store_id, item_id
