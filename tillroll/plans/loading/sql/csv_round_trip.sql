-- The price edits as they are, except that empty text is null.
SELECT change_id, nullif(store_id, '') AS store_id, nullif(item_id, '') AS item_id, wm_yr_wk,
       sell_price, nullif(change_kind, '') AS change_kind, changed_at, nullif(remark, '') AS remark
FROM price_changes
