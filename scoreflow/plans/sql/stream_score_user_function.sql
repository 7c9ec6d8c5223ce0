WITH $records
SELECT partition_no, record_offset, 0.8 * x[11] - 3 * x[2] + 0.5 * x[12] - 8.5005 AS score,
       if(score > 0, 'yes', 'no') AS good_quality_prediction
FROM records
WHERE valid
