WITH RECURSIVE $graded, inputs AS (FROM graded), $latest_scores,
terms AS (
    SELECT point_id, tree_no AS n_trees, leaf_value AS term FROM walk WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT point_id, 0, base_score FROM points, latest
),
staged AS (SELECT point_id, n_trees, sum(term) OVER (PARTITION BY point_id ORDER BY n_trees) AS margin FROM terms)
SELECT n_trees::INTEGER AS n_trees, avg(ln(1 + exp(if(label, -margin, margin)))) AS log_loss,
       count(*) FILTER ((margin > 0) <> label) AS wrong_rows
FROM (SELECT unnest(range(len(trees) + 1)) AS n_trees FROM latest)
LEFT JOIN (FROM graded JOIN points USING (x) JOIN staged USING (point_id)) USING (n_trees)
GROUP BY n_trees
