-- The solvent atoms around amine groups, by distance.
-- uses: amine_groups
WITH pairs AS (
    SELECT state, residue_name, atom_name,
        round(list_distance(amine.point, solvent.point), 9) AS distance
    FROM amine_groups amine JOIN archived_atoms solvent USING (structure_id)
    WHERE residue_name NOT IN ('COR', 'APT')
)
SELECT state, residue_name, atom_name, floor(distance * 4)::BIGINT AS bin, count(*) AS n_pairs
FROM pairs
WHERE distance < 8
GROUP BY ALL
