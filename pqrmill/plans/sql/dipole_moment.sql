-- The dipole of each structure about its centre.
-- uses: charged_atoms
WITH offsets AS (
    SELECT structure_id, charge, x - avg(x) OVER structure AS x, y - avg(y) OVER structure AS y,
        z - avg(z) OVER structure AS z
    FROM charged_atoms
    WHERE charge IS NOT NULL AND point IS NOT NULL
    WINDOW structure AS (PARTITION BY structure_id)
)
SELECT structure_id, count(*) AS n_atoms, round(sum(charge * x), 9) AS dx,
    round(sum(charge * y), 9) AS dy, round(sum(charge * z), 9) AS dz,
    round(sqrt(sum(charge * x) ** 2 + sum(charge * y) ** 2 + sum(charge * z) ** 2), 9) AS magnitude
FROM offsets
GROUP BY ALL
