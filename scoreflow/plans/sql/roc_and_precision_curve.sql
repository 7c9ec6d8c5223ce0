WITH RECURSIVE $graded, inputs AS (FROM graded), $latest_scores
SELECT DISTINCT dense_rank() OVER falling AS point_no, probability AS threshold,
       count(*) FILTER (label) OVER falling AS true_positives,
       count(*) FILTER (NOT label) OVER falling AS false_positives,
       true_positives / nullif(count(*) FILTER (label) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT label) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_score
FROM graded JOIN scores USING (x)
WINDOW falling AS (ORDER BY margin DESC)
