WITH chosen AS (
    SELECT DISTINCT ON (component_id) * FROM components WHERE component_id IS NOT NULL ORDER BY COLUMNS(*) DESC NULLS LAST
),
measured AS (
    SELECT component_id, component_type_id, connection_type_id, list_transform(
        [height_over_tube] || list_transform(
            [bolt_pattern_long, bolt_pattern_wide, base_diameter, shoulder_diameter],
            lambda text: CASE WHEN regexp_full_match(text, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(text AS DOUBLE) END
        ),
        lambda size: CASE WHEN isfinite(size) AND size > 0 AND size != 9999 THEN size END
    ) AS sizes
    FROM chosen
),
comparable AS (
    SELECT *, list_transform(sizes, lambda size: size IS NULL) AS unknown FROM measured
    WHERE component_type_id NOT IN ('NA', '9999') AND connection_type_id NOT IN ('NA', '9999') AND list_count(sizes) > 0
),
pairs AS (
    SELECT a.component_id, b.component_id AS alternative,
        list_max(list_transform(a.sizes, lambda size, i: greatest(size, b.sizes[i]) / least(size, b.sizes[i]))) AS ratio
    FROM comparable a JOIN comparable b USING (component_type_id, connection_type_id, unknown)
    WHERE a.component_id != b.component_id
)
SELECT component_id, count(alternative) AS candidates,
    first(alternative ORDER BY ratio, alternative) AS alternative, min(ratio) AS ratio
FROM measured LEFT JOIN pairs USING (component_id)
GROUP BY component_id
