-- Yearly units and revenue at the twelve crossed levels.
WITH lines AS (
    SELECT sales_year, COLUMNS('_id$'), unit_sales FROM sales
    UNION ALL BY NAME SELECT sales_year, COLUMNS('_id$'), earned FROM earnings
)
SELECT sales_year,
       CASE WHEN grouping(store_id) = 0 THEN 'store' WHEN grouping(state_id) = 0 THEN 'state'
            ELSE 'chain' END AS geo_level,
       CASE WHEN grouping(item_id) = 0 THEN 'item' WHEN grouping(dept_id) = 0 THEN 'department'
            WHEN grouping(cat_id) = 0 THEN 'category' ELSE 'all' END AS product_level,
       coalesce(store_id, state_id) AS geo_id, coalesce(item_id, dept_id, cat_id) AS product_id,
       CAST(sum(unit_sales) AS BIGINT) AS units, CAST(sum(earned) AS DOUBLE) AS revenue
FROM lines
GROUP BY sales_year, GROUPING SETS ((), (state_id), (store_id)),
         GROUPING SETS ((), (cat_id), (dept_id), (item_id))
