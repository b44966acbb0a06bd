-- Each store's 100-day revenue as reported, and with normal ids, no repeats and no price gaps.
WITH reported AS (
    SELECT normal_form AS store_id, sum(earned) AS earned
    FROM earnings LEFT JOIN normal_forms ON spelling = store_id
    WHERE day_no <= 100 GROUP BY normal_form
),
distinct_rows AS (
    SELECT DISTINCT s.normal_form AS store_id, i.normal_form AS item_id, days[1:100] AS days
    FROM unit_rows LEFT JOIN normal_forms s ON s.spelling = store_id
    LEFT JOIN normal_forms i ON i.spelling = item_id
),
clean_sales AS (
    SELECT * FROM (
        SELECT store_id, item_id, unnest(days) AS unit_sales, generate_subscripts(days, 1) AS day_no
        FROM distinct_rows
    ) JOIN calendar USING (day_no) WHERE unit_sales > 0
),
clean_prices AS (
    SELECT s.normal_form AS store_id, i.normal_form AS item_id, week,
           CAST(max(sell_price) AS DECIMAL(24, 2)) AS price,
           max(week) OVER (PARTITION BY s.normal_form, i.normal_form) AS last_week
    FROM weekly_prices JOIN normal_forms s ON s.spelling = store_id
    JOIN normal_forms i ON i.spelling = item_id GROUP BY s.normal_form, i.normal_form, week
),
repaired AS (
    SELECT s.store_id, sum(unit_sales * price) FILTER (s.week <= last_week) AS earned
    FROM clean_sales s ASOF LEFT JOIN clean_prices p
      ON s.store_id = p.store_id AND s.item_id = p.item_id AND s.week >= p.week
    GROUP BY s.store_id
)
SELECT reported.store_id, CAST(reported.earned AS DOUBLE) AS reported_revenue,
       CAST(repaired.earned AS DOUBLE) AS repaired_revenue,
       CAST(rank() OVER (ORDER BY repaired.earned DESC NULLS LAST) AS INTEGER) AS repaired_rank
FROM reported JOIN repaired ON reported.store_id IS NOT DISTINCT FROM repaired.store_id
