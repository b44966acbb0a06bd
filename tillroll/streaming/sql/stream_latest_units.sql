-- The winning report of each store, item and day.
SELECT store_id, item_id, day, unit_sales, report_id, n_reports FROM winning_reports
