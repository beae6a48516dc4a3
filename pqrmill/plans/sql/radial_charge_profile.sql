-- The charge in and inside each shell around the core.
-- uses: charged_atoms
WITH centres AS (
    SELECT structure_id, [avg(x), avg(y), avg(z)] AS centre
    FROM charged_atoms
    WHERE state = 'core' AND point IS NOT NULL
    GROUP BY ALL
), shells AS (
    SELECT structure_id, floor(round(list_distance(point, centre), 9))::BIGINT AS shell,
        count(*) AS n_atoms, coalesce(sum(charge), 0) AS charge
    FROM charged_atoms JOIN centres USING (structure_id)
    WHERE point IS NOT NULL
    GROUP BY ALL
)
SELECT structure_id, shell, n_atoms, round(charge, 6) AS shell_charge,
    round(sum(charge) OVER (PARTITION BY structure_id ORDER BY shell), 6) AS enclosed_charge
FROM shells
