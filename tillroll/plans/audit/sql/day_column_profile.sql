-- Cell counts by kind, extremes and net total of each day.
SELECT day, count(cells.day_no) FILTER (unit_sales IS NULL) AS n_null,
       count(*) FILTER (unit_sales < 0) AS n_negative, count(*) FILTER (unit_sales = 0) AS n_zero,
       count(*) FILTER (unit_sales > 0) AS n_positive, min(unit_sales) AS min_units,
       max(unit_sales) AS max_units, CAST(sum(unit_sales) AS BIGINT) AS net_units
FROM calendar LEFT JOIN cells USING (day) WHERE calendar.day_no <= 1913 GROUP BY day
