WITH RECURSIVE $scored_records
SELECT event_key, event_value, verdict AS good_quality_prediction
FROM scored_records
WHERE valid
QUALIFY event_key IS NULL OR row_number() OVER (PARTITION BY record_key, record_value) = 1
