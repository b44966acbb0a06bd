-- Each store and item with its most frequent attributes, and its first and last sale.
WITH mentions AS (
    SELECT *, list_filter(range(1, len(days) + 1), lambda n: days[n] > 0) AS sold FROM (
        SELECT 'store' AS entity, store_id AS entity_id, state_id, days FROM unit_rows
        UNION ALL BY NAME
        SELECT 'item' AS entity, item_id AS entity_id, dept_id, cat_id, days FROM unit_rows
    ) WHERE entity_id IS NOT NULL
),
winners AS (
    SELECT entity, entity_id, attribute, given
    FROM mentions UNPIVOT (given FOR attribute IN (state_id, dept_id, cat_id))
    GROUP BY entity, entity_id, attribute, given
    QUALIFY 1 = rank() OVER (PARTITION BY entity, entity_id, attribute ORDER BY -count(*), given)
),
chosen AS (
    SELECT entity, entity_id, max(given) FILTER (attribute = 'state_id') AS state_id,
           max(given) FILTER (attribute = 'dept_id') AS dept_id,
           max(given) FILTER (attribute = 'cat_id') AS cat_id
    FROM winners GROUP BY ALL
)
SELECT entity, entity_id, c.state_id, c.dept_id, c.cat_id, count(*) AS n_rows,
       count(*) FILTER (m.state_id IS DISTINCT FROM c.state_id OR m.cat_id IS DISTINCT FROM c.cat_id
                        OR m.dept_id IS DISTINCT FROM c.dept_id) AS n_differing,
       min(earliest.cal_date) AS first_sale, max(latest.cal_date) AS last_sale
FROM mentions m LEFT JOIN chosen c USING (entity, entity_id)
LEFT JOIN calendar earliest ON earliest.day_no = sold[1]
LEFT JOIN calendar latest ON latest.day_no = sold[-1]
GROUP BY ALL
