SELECT batch_id, $measures, is_red, good_quality_prediction, appended_at
FROM scored_wines
QUALIFY appended_at = min(appended_at) OVER (PARTITION BY batch_id)
