-- The wide table cut down to item, store and the first 100 days.
SELECT item_id, store_id, COLUMNS('^d_([0-9]{1,2}|100)$') FROM daily_units
