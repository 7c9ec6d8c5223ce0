WITH history AS (
    SELECT *, list_count($features) = 12 AS complete,
           appended_at = min(appended_at) OVER (PARTITION BY batch_id) AS is_first
    FROM scored_wines
)
SELECT batch_id, min(appended_at) AS first_appended_at, count(DISTINCT appended_at) AS appends,
       count(*) FILTER (is_first) AS batch_rows, count(*) FILTER (NOT is_first) AS replayed_rows,
       count(*) FILTER (is_first AND good_quality_prediction = 'yes') AS yes_rows,
       count(*) FILTER (is_first AND NOT complete) AS incomplete_rows, yes_rows / batch_rows AS yes_share
FROM history
GROUP BY batch_id
