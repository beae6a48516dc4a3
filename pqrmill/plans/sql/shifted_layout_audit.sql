-- The good atom lines that read differently one column late.
-- uses: atom_line_fields
WITH readings AS (
    SELECT *, list_transform(
        list_transform([line[31:39], line[40:47], line[48:55]], lambda field: trim(field, E' \t')),
        lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE))
                    THEN TRY_CAST(field AS DOUBLE) END) AS shifted
    FROM atom_line_fields
    WHERE reason IS NULL
)
SELECT structure_id, line_no,
    CASE WHEN list_count(shifted) < 3 THEN 'unreadable' ELSE 'changed' END AS effect,
    x, y, z, shifted[1] AS shifted_x, shifted[2] AS shifted_y, shifted[3] AS shifted_z
FROM readings
WHERE shifted IS DISTINCT FROM [x, y, z]
