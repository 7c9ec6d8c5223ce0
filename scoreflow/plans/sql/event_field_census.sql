WITH $records,
members AS (
    SELECT partition_no, record_offset, record_ts, unnest(json_keys(object)) AS member_name,
           unnest(json_type(object, '$.*')) AS kind, generate_subscripts(json_keys(object), 1) AS place
    FROM records
),
counted AS (
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY partition_no, record_offset, member_name)
)
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS record_count, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       list_contains($json_names, member_name) AS in_schema
FROM counted
GROUP BY ALL
