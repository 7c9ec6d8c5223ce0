WITH RECURSIVE $scored_records
SELECT event_key, partition_no, record_offset, record_ts, verdict AS good_quality_prediction
FROM scored_records
WHERE event_key IS NOT NULL AND (valid OR record_value IS NULL)
QUALIFY valid AND row_number() OVER (
    PARTITION BY record_key ORDER BY record_ts DESC, partition_no DESC, record_offset DESC) = 1
