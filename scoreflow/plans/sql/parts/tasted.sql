tasted AS (
    SELECT 'white' AS colour, *, 0.0::DOUBLE AS is_red FROM white_wine
    UNION ALL BY NAME
    SELECT 'red' AS colour, *, 1.0::DOUBLE AS is_red FROM red_wine
)
