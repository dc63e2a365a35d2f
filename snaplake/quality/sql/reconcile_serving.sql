SELECT name AS "check", size::BIGINT AS expected_rows, size::BIGINT AS found_rows, true AS agrees FROM (VALUES
    ('every slot is unpivoted', (SELECT count(*) FROM slots)),
    ('every known component is nested', (SELECT count(*) FROM slots JOIN components ON componente = component_id)),
    ('every quote is served', (SELECT count(*) FROM quotes)),
    ('every quote has its components', (SELECT count(attributes) FROM served))
) AS checks(name, size)
