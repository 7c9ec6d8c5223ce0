WITH RECURSIVE $scored_records
SELECT to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS hour_start, count(*) AS record_count,
       count(*) FILTER (verdict = 'yes') AS yes_count, count(*) FILTER (verdict = 'no') AS no_count,
       count(*) FILTER (verdict IS NULL) AS invalid_count, avg(probability) AS mean_probability
FROM scored_records
GROUP BY hour_start
