-- Walks every distinct feature list x of inputs down every tree of the models in chosen.
nodes AS (
    SELECT model_path, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT model_path, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM chosen)
),
points AS MATERIALIZED (
    SELECT row_number() OVER () AS point_id, x FROM (SELECT DISTINCT x FROM inputs WHERE list_count(x) = 12)
),
walk AS (
    SELECT point_id, nodes.* FROM points, nodes WHERE node_no = 0
    UNION ALL
    SELECT point_id, nodes.*
    FROM walk JOIN points USING (point_id) JOIN nodes
      ON nodes.model_path = walk.model_path AND nodes.tree_no = walk.tree_no
     AND nodes.node_no = if(x[walk.feature + 1] <= walk.threshold, walk.left_node, walk.right_node)
    WHERE walk.leaf_value IS NULL
),
scores AS (
    SELECT model_path, x, base_score + terms AS margin, 1 / (1 + exp(-margin)) AS probability,
           if(probability > 0.5, 'yes', 'no') AS verdict
    FROM (SELECT model_path, point_id, sum(leaf_value) AS terms FROM walk GROUP BY ALL)
    JOIN points USING (point_id) JOIN chosen USING (model_path)
)
