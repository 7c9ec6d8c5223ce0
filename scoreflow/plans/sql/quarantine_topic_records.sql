WITH $records
SELECT partition_no, record_offset, octet_length(record_value)::INTEGER AS value_bytes,
       CASE WHEN record_value IS NULL OR regexp_full_match(event_value, '[ \t\r\n]*') THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN list_count(texts) < 12 THEN 'missing_feature' ELSE 'bad_feature' END AS reason,
       ($json_names)[CASE reason WHEN 'missing_feature' THEN list_position(texts, NULL)
                                 WHEN 'bad_feature' THEN list_position(x, NULL) END] AS feature_name
FROM records
WHERE valid IS NOT TRUE
