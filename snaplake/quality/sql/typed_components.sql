SELECT component_id,
    nullif(nullif(COLUMNS('^(component_type_id|type|connection_type_id|outside_shape|base_type)$'), 'NA'),
        '9999') AS '\1',
    nullif(height_over_tube, 9999) AS height_over_tube,
    nullif(try_cast(regexp_extract(COLUMNS('^(bolt_pattern_.*)$'), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 9999) AS '\1',
    map {'yes': true, 'no': false}[translate(groove, 'YESNO', 'yesno')] AS groove,
    nullif(try_cast(regexp_extract(COLUMNS('^(.*_diameter)$'), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 9999) AS '\1',
    map {'yes': true, 'no': false}[translate(unique_feature, 'YESNO', 'yesno')] AS unique_feature,
    map {'yes': true, 'no': false}[translate(orientation, 'YESNO', 'yesno')] AS orientation,
    nullif(try_cast(regexp_extract(weight, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 9999) AS weight
FROM components
