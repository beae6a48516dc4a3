-- The charge totals of each structure.
-- uses: charged_atoms
WITH totals AS (
    SELECT structure_id,
        round(coalesce(sum(charge) FILTER (state = 'core'), 0), 6) AS core_charge,
        round(coalesce(sum(charge) FILTER (state <> 'core'), 0), 6) AS ligand_charge,
        round(coalesce(sum(charge), 0), 6) AS net_charge,
        count(DISTINCT residue_number) FILTER (state = 'protonated') AS n_protonated,
        count(DISTINCT residue_number) FILTER (state = 'unprotonated') AS n_unprotonated,
        count(*) - count(charge) AS n_uncharged
    FROM charged_atoms
    GROUP BY ALL
)
SELECT *, n_uncharged = 0 AND round(abs(net_charge - round(net_charge)), 6) <= 0.001 AS plausible
FROM totals
