WITH RECURSIVE $graded, inputs AS (FROM graded), $latest_scores,
ranked AS (
    SELECT segment, label,
           rank() OVER (PARTITION BY segment ORDER BY margin)
           + (count(*) OVER (PARTITION BY segment, margin) - 1) / 2 AS mean_rank
    FROM (SELECT unnest(['all', colour]) AS segment, label, margin FROM graded JOIN scores USING (x))
)
SELECT segment, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
       (sum(mean_rank) FILTER (label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM unnest(['all', 'white', 'red']) segments(segment) LEFT JOIN ranked USING (segment)
GROUP BY segment
