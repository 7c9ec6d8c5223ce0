requests AS (
    SELECT floor(sample_id / 500)::BIGINT AS request_id, list(sample_id ORDER BY sample_id) AS sample_ids,
           list(list_transform([$measures], lambda t: coalesce(to_json(t)::VARCHAR, 'null'))
                || [if(isfinite(is_red), is_red::VARCHAR, 'null')] ORDER BY sample_id) AS cells,
           array_to_string(list_transform(cells, lambda line: '[' || array_to_string(line, ',') || ']'), ',') AS lines
    FROM inference_samples
    GROUP BY request_id
)
