-- Each reported sale with each valid edit of its price in the 168 hours after it was sent.
SELECT report_id, change_id, store_id, item_id, week, unit_sales, sell_price AS new_price
FROM reports JOIN valid_changes USING (store_id, item_id, week)
WHERE unit_sales > 0 AND changed_at > reported_at AND changed_at <= reported_at + INTERVAL 168 HOUR
