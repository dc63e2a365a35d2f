WITH days AS (
    SELECT ingest_date, max(loaded_at) AS loaded_at, row_number() OVER (ORDER BY ingest_date) AS day_number
    FROM comp_boss GROUP BY 1
),
states AS (
    SELECT DISTINCT ON (component_id, day_number) * EXCLUDE (loaded_at)
    FROM comp_boss JOIN days USING (ingest_date, loaded_at) WHERE component_id IS NOT NULL
    ORDER BY COLUMNS(* EXCLUDE (loaded_at)) DESC NULLS LAST
),
numbered AS (
    SELECT *, day_number - row_number() OVER (
        PARTITION BY component_id, component_type_id, type, connection_type_id, outside_shape, base_type,
            height_over_tube, bolt_pattern_long, bolt_pattern_wide, groove, base_diameter, shoulder_diameter,
            unique_feature, orientation, weight
        ORDER BY day_number
    ) AS run
    FROM states
),
runs AS (
    SELECT * EXCLUDE (ingest_date, day_number), min(ingest_date) AS valid_from, max(day_number) AS last_number
    FROM numbered GROUP BY ALL
)
SELECT component_id, row_number() OVER (PARTITION BY component_id ORDER BY valid_from)::INTEGER AS version,
    valid_from, days.ingest_date AS valid_to, runs.* EXCLUDE (component_id, run, valid_from, last_number)
FROM runs LEFT JOIN days ON day_number = last_number + 1
