WITH RECURSIVE $scored_records
SELECT partition_no, record_offset, event_key AS source_key, verdict AS good_quality_prediction
FROM scored_records
WHERE valid
