-- The days more than five standard deviations above the mean of the 28 days before.
WITH compared AS (
    SELECT *, sum(units) OVER prior AS total,
           sum(CAST(units AS HUGEINT) * units) OVER prior AS squares
    FROM series
    WINDOW prior AS (
        PARTITION BY store_id, item_id ORDER BY day_no ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, item_id, day_no, units, total / 28 AS prior_mean,
       sqrt(28 * squares - total * total) / 28 AS prior_sd
FROM compared
WHERE day_no >= 29 AND units >= 10 AND total > 0 AND 28 * units > total
  AND (28 * units - total) * (28 * units - total) > 25 * (28 * squares - total * total)
