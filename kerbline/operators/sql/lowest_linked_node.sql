-- For each node of the symmetric links(a, b), the lowest node that a chain of links leads to.
WITH RECURSIVE lowest(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM lowest AS changed
    JOIN links ON links.a = changed.node
    JOIN recurring.lowest AS known ON known.node = links.b
    WHERE changed.label < known.label
    GROUP BY links.b
)
FROM lowest
