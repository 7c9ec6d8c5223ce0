WITH $tasted
SELECT colour || '_wine' AS source_table, sample_id, $measures, is_red, quality FROM tasted
UNION ALL
SELECT 'inference_samples', sample_id, $measures, is_red, NULL FROM inference_samples
