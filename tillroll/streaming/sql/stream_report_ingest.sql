-- Each report once, with its week and status.
SELECT report_id, store_id, item_id, day, week, unit_sales, reported_at,
       CASE WHEN store_id IS NULL OR item_id IS NULL OR day IS NULL OR unit_sales IS NULL
                THEN 'null_field'
            WHEN week IS NULL THEN 'unknown_day' ELSE 'ok' END AS status
FROM reports
