samples AS (SELECT *, $features AS x, list_count(x) = 12 AS complete FROM inference_samples)
