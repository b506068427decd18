-- The edges of the valid line in the column geom.
flatten([
    [
        {'x1': piece[i][1], 'y1': piece[i][2], 'x2': piece[i + 1][1], 'y2': piece[i + 1][2]}
        FOR i IN range(1, len(piece))
    ]
    FOR piece IN ${line_pieces}
])
