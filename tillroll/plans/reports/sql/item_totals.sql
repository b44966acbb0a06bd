-- Each row's units over the first 100 days and over all days; null if one of those cells is.
SELECT store_id, item_id,
       CASE WHEN list_count(days[1:100]) = 100 THEN CAST(list_sum(days[1:100]) AS INTEGER) END
           AS sum_n_days_item_sales,
       CASE WHEN list_count(days) = len(days)
            THEN CAST(list_sum(days) AS BIGINT) END AS sum_all_days,
       CAST(len(days) - list_count(days) AS INTEGER) AS null_days
FROM unit_rows
