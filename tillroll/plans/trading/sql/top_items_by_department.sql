-- The two items with the most net units in each state, department and year.
SELECT state_id, dept_id, sales_year, item_id, CAST(sum(unit_sales) AS BIGINT) AS units,
       CAST(rank() OVER (PARTITION BY state_id, dept_id, sales_year ORDER BY units DESC) AS INTEGER)
           AS item_rank,
       count(DISTINCT store_id) FILTER (unit_sales > 0) AS n_stores
FROM cells GROUP BY state_id, dept_id, sales_year, item_id HAVING units > 0
QUALIFY item_rank <= 2
