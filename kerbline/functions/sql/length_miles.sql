-- The great-circle length of the valid line in the column geom.
list_sum(list_sort([
    2 * 3958.8 * asin(sqrt(least(
        1,
        sin(radians(edge.y2 - edge.y1) / 2) ** 2
        + cos(radians(edge.y1)) * cos(radians(edge.y2)) * sin(radians(edge.x2 - edge.x1) / 2) ** 2
    )))
    FOR edge IN ${line_edges}
]))
