-- The stores, items and days whose units differ between the two exports.
WITH old AS (
    SELECT store_id, item_id, day, CAST(sum(unit_sales) AS BIGINT) AS old_units
    FROM cells WHERE day_no <= 100 GROUP BY ALL
),
new AS (
    SELECT store_id, item_id, day, CAST(sum(unit_sales) AS BIGINT) AS new_units
    FROM restated GROUP BY ALL
)
SELECT store_id, item_id, day, old_units, new_units,
       CASE WHEN old.day IS NULL THEN 'added' WHEN new.day IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind
FROM old FULL JOIN new USING (store_id, item_id, day)
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND old_units IS DISTINCT FROM new_units
