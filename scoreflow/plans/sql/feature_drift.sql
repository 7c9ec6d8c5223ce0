WITH $records, $graded,
baseline AS (SELECT generate_subscripts(x[:11], 1) AS place, unnest(x[:11]) AS value FROM graded),
observed AS (
    SELECT event_date, generate_subscripts(x[:11], 1) AS place, unnest(x[:11]) AS value FROM records WHERE valid
),
deciles AS (
    SELECT place, list_transform(range(1, 10), lambda k: rising[(k * len(rising) + 9) // 10]) AS cuts
    FROM (SELECT place, list(value ORDER BY value) AS rising FROM baseline GROUP BY place)
),
shares AS (
    SELECT event_date, place, bin_no, count(*) AS size,
           (count_if(len(list_filter(cuts, lambda cut: cut < value)) = bin_no) + 0.5)::DOUBLE / (size + 5) AS share
    FROM (FROM observed UNION ALL BY NAME FROM baseline) JOIN deciles USING (place), range(10) bins(bin_no)
    GROUP BY event_date, place, bin_no
)
SELECT p.event_date, lower(($json_names)[place]) AS feature_name, p.size AS event_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN shares q USING (place, bin_no)
WHERE p.event_date IS NOT NULL AND q.event_date IS NULL
GROUP BY ALL
