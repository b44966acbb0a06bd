-- The number of rows that fail each check.
WITH unit_flags AS (
    SELECT store_id IS NULL OR item_id IS NULL AS null_key,
           NOT null_key AND count(*) OVER (PARTITION BY store_id, item_id) > 1 AS repeated_key,
           list_count(days) < len(days) AS null_cell,
           list_min(days) < 0 AS negative_cell,
           NOT null_key AND NOT EXISTS (
               FROM prices p WHERE p.store_id = u.store_id AND p.item_id = u.item_id) AS no_prices
    FROM unit_rows u
),
price_flags AS (
    SELECT store_id IS NULL OR item_id IS NULL OR week IS NULL AS null_key,
           NOT null_key AND count(*) OVER (PARTITION BY store_id, item_id, week) > 1
               AS repeated_key,
           sell_price IS NULL AS null_price,
           sell_price <= 0 AS non_positive_price,
           week NOT IN (SELECT week FROM weeks) AS unknown_week,
           store_id IS NOT NULL AND item_id IS NOT NULL AND NOT EXISTS (
               FROM daily_units u WHERE p.store_id = u.store_id AND p.item_id = u.item_id
           ) AS unknown_pair
    FROM prices p
),
unit_counts AS (SELECT count(*) AS total_rows, count(nullif(COLUMNS(*), false)) FROM unit_flags),
price_counts AS (SELECT count(*) AS total_rows, count(nullif(COLUMNS(*), false)) FROM price_flags)
SELECT 'daily_units' AS table_name, check_name, bad_rows, total_rows
FROM unit_counts UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
UNION ALL
SELECT 'sell_prices', check_name, bad_rows, total_rows
FROM price_counts UNPIVOT (bad_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
