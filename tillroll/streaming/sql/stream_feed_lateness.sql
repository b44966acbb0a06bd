-- Reports by store and UTC hour of sending, and how late they came.
WITH delays AS (
    SELECT store_id, to_timestamp(floor(epoch(reported_at) / 3600) * 3600) AS hour_start,
           (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS delay
    FROM reports
)
SELECT store_id, hour_start, count(*) AS n_reports, count(*) FILTER (delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL
