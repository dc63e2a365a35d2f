WITH unfit AS (SELECT line_id, arg_min(column_name, position) AS leftmost FROM landing_values WHERE misfits GROUP BY 1)
SELECT line_id, file_id, source, CASE
    WHEN len(fields) != len(names) THEN 'field_count'
    WHEN coalesce(fields[list_position(names, if(source = 'comp_boss', 'component_id', 'tube_assembly_id'))],
        'NA') = 'NA'
        THEN 'missing_id'
    WHEN leftmost IS NOT NULL THEN 'bad_value'
END AS reason, if(reason = 'bad_value', leftmost, NULL) AS column_name, line
FROM split_lines LEFT JOIN unfit USING (line_id) WHERE reason IS NOT NULL
