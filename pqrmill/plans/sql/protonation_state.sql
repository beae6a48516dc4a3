-- Each ligand with the state that its size stands for.
-- uses: archived_atoms
SELECT structure_id, residue_number, count(*) AS n_atoms, min(atom_pos) AS first_pos,
    CASE count(*) WHEN 13 THEN 'protonated' WHEN 12 THEN 'unprotonated' ELSE 'dropped' END AS state
FROM archived_atoms
WHERE residue_name = 'APT'
GROUP BY ALL
