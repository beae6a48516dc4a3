-- The atoms and residues of each structure, by fate.
-- uses: archived_atom_fates
SELECT structure_id, fate, count(*) AS n_atoms,
    count(DISTINCT (residue_name, residue_number)) AS n_residues
FROM archived_atom_fates
GROUP BY ALL
