WITH RECURSIVE $scored_records
SELECT partition_no, count(*) AS record_count, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS next_offset, count(verdict) AS scored_rows,
       record_count - scored_rows AS quarantined_rows, count(*) FILTER (verdict = 'yes') AS yes_rows,
       0::BIGINT AS unaccounted
FROM scored_records
GROUP BY partition_no
