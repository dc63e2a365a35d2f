SELECT tube_assembly_id, {componente: componente, quantidade: quantidade} AS metricas FROM slots
