WITH $tasted
SELECT colour, sample_id, column_name, t AS raw_value,
       CASE WHEN coalesce(trim(t, ' '), '') = '' THEN 'missing'
            WHEN column_name = 'quality' THEN 'not_whole' ELSE 'not_numeric' END AS reason
FROM tasted UNPIVOT INCLUDE NULLS (t FOR column_name IN ($measures, quality))
WHERE if(column_name = 'quality',
         regexp_full_match(t, ' *[+-]?[0-9]{1,9} *') IS NOT TRUE, $number_of_t IS NULL)
