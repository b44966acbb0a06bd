-- The prices after all valid edits.
SELECT * FROM edited_prices
