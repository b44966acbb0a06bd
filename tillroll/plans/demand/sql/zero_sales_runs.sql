-- The gaps of a week or more between two sales in which ten units or more were expected.
WITH gaps AS (
    SELECT store_id, item_id, lag(day_no) OVER (pair ORDER BY day_no) + 1 AS first_day,
           day_no - 1 AS last_day, last_day - first_day + 1 AS n_days,
           sum(units) OVER pair AS total,
           max(day_no) OVER pair - min(day_no) OVER pair + 1 AS span
    FROM series WHERE units > 0 WINDOW pair AS (PARTITION BY store_id, item_id)
)
SELECT store_id, item_id, first_day, last_day, n_days, n_days * total / span AS expected_units
FROM gaps WHERE n_days >= 7 AND n_days * total >= 10 * span
