-- Each category's units on event days against event-free days one and two weeks away.
WITH daily AS (
    SELECT cat_id, day_no, event_name, sum(greatest(unit_sales, 0)) AS units FROM cells GROUP BY ALL
),
compared AS (
    SELECT e.event_name, e.cat_id, e.day_no, e.units, avg(nearby.units) AS baseline
    FROM daily e JOIN daily nearby
      ON nearby.cat_id IS NOT DISTINCT FROM e.cat_id AND abs(nearby.day_no - e.day_no) IN (7, 14)
    WHERE e.event_name IS NOT NULL AND nearby.event_name IS NULL GROUP BY ALL
)
SELECT event_name, cat_id, CAST(count(*) AS INTEGER) AS n_days,
       CAST(sum(units) AS BIGINT) AS event_units, sum(baseline) AS baseline_units,
       event_units / nullif(baseline_units, 0) AS uplift
FROM compared GROUP BY event_name, cat_id
