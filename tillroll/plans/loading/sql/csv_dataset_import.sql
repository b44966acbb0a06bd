-- Each column's rows, nulls and control total, with empty text taken as null.
WITH measured AS (
    FROM (SELECT 'daily_units' AS table_name, CAST(COLUMNS('^d_[0-9]+$') AS BIGINT) AS "\0",
                 length(nullif(COLUMNS('^.*id$'), '')) AS "\0" FROM daily_units)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'sales_calendar' AS table_name, length(nullif(COLUMNS('^(d|event_.*)$'), '')) AS "\0",
                 CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk, cal_date - DATE '1970-01-01' AS cal_date
          FROM sales_calendar)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL
    FROM (SELECT 'sell_prices' AS table_name, length(nullif(COLUMNS('^.*id$'), '')) AS "\0",
                 CAST(wm_yr_wk AS BIGINT) AS wm_yr_wk, CAST(100 * sell_price AS BIGINT) AS sell_price
          FROM sell_prices)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT c.table_name, c.column_name, count(m.column_name) AS n_rows,
       count(m.column_name) - count(amount) AS n_null,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS control_total
FROM information_schema.columns c LEFT JOIN measured m USING (table_name, column_name)
WHERE c.table_name IN ('daily_units', 'sales_calendar', 'sell_prices') GROUP BY ALL
