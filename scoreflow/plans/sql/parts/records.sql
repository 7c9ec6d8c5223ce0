records AS (
    SELECT *, list_count(x) = 12 AS valid
    FROM (
        SELECT *, list_transform(texts[:11] || [if(red_is_number, texts[12], NULL)], lambda t: $number_of_t) AS x
        FROM (
            SELECT * EXCLUDE (t), decode(record_key) AS event_key, t AS event_value,
                   $object_of_t AS object,
                   json_extract_string(object, $json_names) AS texts,
                   json_type(object, 'is_red') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS red_is_number,
                   json_extract_string(object, 'processingTime') AS stamp,
                   CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
                        THEN try_cast(stamp AS TIMESTAMPTZ) END AS processing_time,
                   make_timestamp(epoch_us(record_ts))::DATE AS event_date
            FROM (SELECT *, try(decode(record_value)) AS t FROM source_topic)
        )
    )
)
