-- The written atoms with their charge, radius and chain.
-- uses: charged_atoms, listed_radii
SELECT structure_id, atom_pos, records, atom_id, atom_name, residue_name,
    if(residue_name = 'COR', 'A', 'B') AS chain_id, residue_number, x, y, z, charge, radius
FROM charged_atoms LEFT JOIN listed_radii USING (forcefield_id, residue_name, lookup_name)
