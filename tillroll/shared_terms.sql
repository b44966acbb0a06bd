-- The terms in which the jobs' SQL statements are written.
WITH calendar AS (
    SELECT d AS day, CAST(substr(d, 3) AS INTEGER) AS day_no, wm_yr_wk AS week,
           CAST(dense_rank() OVER (ORDER BY wm_yr_wk) AS INTEGER) AS week_no, cal_date,
           CAST(date_trunc('month', cal_date) AS DATE) AS month_start,
           CAST(year(cal_date) AS INTEGER) AS sales_year, event_name
    FROM sales_calendar
),
weeks AS (SELECT DISTINCT week, week_no FROM calendar),
unit_rows AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, list_value(*COLUMNS('^d_[0-9]+$')) AS days
    FROM daily_units
),
cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (days), unnest(days) AS unit_sales,
               CAST(generate_subscripts(days, 1) AS INTEGER) AS day_no
        FROM unit_rows
    ) JOIN calendar USING (day_no)
),
restated AS (
    SELECT * FROM restated_units
    UNPIVOT INCLUDE NULLS (unit_sales FOR day IN (COLUMNS('^d_[0-9]+$'))) JOIN calendar USING (day)
),
sales AS (SELECT * FROM cells WHERE unit_sales > 0),
prices AS (
    SELECT store_id, item_id, wm_yr_wk AS week, sell_price,
           CAST(sell_price AS DECIMAL(24, 2)) AS exact_price
    FROM sell_prices
),
earnings AS (
    SELECT *, unit_sales * exact_price AS earned
    FROM sales LEFT JOIN prices USING (store_id, item_id, week)
),
series AS (
    SELECT store_id, item_id, day_no, CAST(sum(greatest(unit_sales, 0)) AS BIGINT) AS units
    FROM cells WHERE store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
weekly_units AS (
    SELECT store_id, item_id, week, CAST(sum(unit_sales) AS BIGINT) AS units FROM sales GROUP BY ALL
),
weekly_prices AS (
    SELECT store_id, item_id, week, week_no, max(sell_price) AS sell_price
    FROM prices JOIN weeks USING (week)
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND sell_price > 0 GROUP BY ALL
),
spellings AS (
    FROM (SELECT store_id, item_id FROM daily_units UNION ALL SELECT store_id, item_id FROM prices)
    UNPIVOT (spelling FOR id_column IN (store_id, item_id))
),
normal_forms AS (
    SELECT DISTINCT spelling, translate(
        trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS normal_form
    FROM spellings
),
whole_weeks AS (SELECT week FROM calendar GROUP BY week HAVING max(day_no) <= 1913),
valid_changes AS (
    SELECT DISTINCT change_id, store_id, item_id, wm_yr_wk AS week, changed_at,
           CASE WHEN change_kind = 'set' THEN sell_price END AS sell_price
    FROM price_changes
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL
      AND (change_kind = 'remove' OR change_kind = 'set' AND sell_price IS NOT NULL)
),
edited_prices AS (
    SELECT store_id, item_id, week, sell_price, CAST(NULL AS BIGINT) AS change_id
    FROM prices ANTI JOIN valid_changes USING (store_id, item_id, week)
    UNION ALL
    SELECT store_id, item_id, week, sell_price, change_id FROM valid_changes
    QUALIFY sell_price IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY store_id, item_id, week ORDER BY changed_at DESC, change_id DESC)
),
reports AS (
    SELECT r.* EXCLUDE (d), r.d AS day, c.day_no, c.week
    FROM (SELECT DISTINCT * FROM unit_reports) r LEFT JOIN calendar c ON r.d = c.day
),
winning_reports AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, item_id, day) AS n_reports FROM reports
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND unit_sales IS NOT NULL
      AND week IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id, item_id, day ORDER BY reported_at DESC, report_id DESC)
)
