$tasted,
graded AS (
    SELECT colour, sample_id, $features AS x, try_cast(trim(quality) AS INTEGER) >= 7 AS label
    FROM tasted
    WHERE list_count(x) = 12 AND regexp_full_match(quality, ' *[+-]?[0-9]{1,9} *')
)
