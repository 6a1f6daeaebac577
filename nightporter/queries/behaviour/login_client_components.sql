-- Every node takes over the least login that a neighbour knows, until nothing changes.
WITH RECURSIVE labels (node_kind, node_name, component) USING KEY (node_kind, node_name) AS (
    SELECT node_kind, node_name, min(if(node_kind = 'login', node_name, other_name))
    FROM shared_use_links
    GROUP BY ALL
    UNION ALL
    SELECT other_kind, other_name, min(labels.component)
    FROM labels
    JOIN shared_use_links USING (node_kind, node_name)
    JOIN recurring.labels known ON known.node_kind = other_kind AND known.node_name = other_name
    WHERE labels.component < known.component
    GROUP BY ALL
)
SELECT
    *,
    count(*) FILTER (node_kind = 'login') OVER (PARTITION BY component) AS component_logins,
    count(*) FILTER (node_kind = 'client') OVER (PARTITION BY component) AS component_clients
FROM labels
