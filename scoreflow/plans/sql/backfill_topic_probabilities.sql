WITH RECURSIVE $scored_records
SELECT partition_no, record_offset, event_date, probability AS probability_good,
       1 - probability AS probability_other, probability > 0.5 AS prediction
FROM scored_records
WHERE valid
