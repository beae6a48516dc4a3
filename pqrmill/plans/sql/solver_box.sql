-- The box and grid around each converted structure.
-- uses: assign_radii
WITH boxes AS (
    SELECT structure_id,
        round(min(x - r), 6) AS x_min, round(max(x + r), 6) AS x_max,
        round(min(y - r), 6) AS y_min, round(max(y + r), 6) AS y_max,
        round(min(z - r), 6) AS z_min, round(max(z + r), 6) AS z_max
    FROM (SELECT *, coalesce(radius, 0) AS r FROM assign_radii)
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    GROUP BY ALL
)
SELECT *,
    ceil(round(x_max - x_min + 20, 6) * 2)::BIGINT + 1 AS nx,
    ceil(round(y_max - y_min + 20, 6) * 2)::BIGINT + 1 AS ny,
    ceil(round(z_max - z_min + 20, 6) * 2)::BIGINT + 1 AS nz
FROM boxes
