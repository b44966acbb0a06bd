-- The lines of both reports over 100 days, with 5 stores and 2 items. In CSV an empty id is null.
WITH amounts AS (
    SELECT 'stores' AS report, nullif(store_id, '') AS store_id, CAST(NULL AS VARCHAR) AS item_id,
           CAST(sum(earned) FILTER (store_id <> '' AND item_id <> '') AS DOUBLE) AS amount
    FROM earnings WHERE day_no <= 100 GROUP BY nullif(store_id, '')
    UNION ALL
    SELECT 'items', nullif(store_id, ''), nullif(item_id, ''),
           CASE WHEN list_count(days[1:100]) = 100 THEN list_sum(days[1:100]) END
    FROM unit_rows
)
SELECT *, CAST(rank() OVER (
    PARTITION BY report, CASE WHEN report = 'items' THEN store_id END
    ORDER BY amount DESC NULLS LAST) AS INTEGER) AS place
FROM amounts QUALIFY place <= CASE WHEN report = 'stores' THEN 5 ELSE 2 END
