SELECT tube_assembly_id, slot, {componente: componente, quantidade: quantidade} AS metricas, components.*
FROM slots LEFT JOIN components ON componente = component_id
