-- Each report at the last valid edit of its price before sending, or else the highest listed price.
WITH listed AS (SELECT store_id, item_id, week, max(sell_price) AS price FROM prices GROUP BY ALL),
known AS (
    SELECT report_id, change_id, unit_sales,
           CASE WHEN change_id IS NULL THEN price ELSE c.sell_price END AS sell_price
    FROM reports r LEFT JOIN listed USING (store_id, item_id, week)
    LEFT JOIN valid_changes c
      ON c.store_id = r.store_id AND c.item_id = r.item_id AND c.week = r.week
     AND c.changed_at <= r.reported_at
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT report_id, change_id, sell_price, unit_sales * sell_price AS total_price FROM known
