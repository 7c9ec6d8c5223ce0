WITH RECURSIVE $graded, inputs AS (FROM graded), $latest_scores
SELECT least(floor(probability * 10), 9)::INTEGER AS band_no, count(*) AS band_rows,
       avg(probability) AS mean_probability, avg(label::DOUBLE) AS positive_share
FROM graded JOIN scores USING (x)
GROUP BY band_no
