-- Each store's five closest peers by the cosine of their units per item.
WITH totals AS (
    SELECT store_id, item_id, CAST(sum(units) AS DOUBLE) AS sold,
           sqrt(sum(sold * sold) OVER (PARTITION BY store_id)) AS norm
    FROM series WHERE units > 0 GROUP BY store_id, item_id
)
SELECT a.store_id, b.store_id AS peer_store_id,
       round(sum(a.sold * b.sold) / max(a.norm * b.norm), 9) AS similarity,
       CAST(rank() OVER (PARTITION BY a.store_id ORDER BY similarity DESC) AS INTEGER) AS peer_rank
FROM totals a JOIN totals b ON a.item_id = b.item_id AND a.store_id <> b.store_id
GROUP BY a.store_id, b.store_id QUALIFY peer_rank <= 5
