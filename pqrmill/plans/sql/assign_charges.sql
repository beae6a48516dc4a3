-- The written atoms with their charge.
-- uses: charged_atoms
SELECT structure_id, atom_pos, atom_id, atom_name, residue_name, residue_number, state, charge
FROM charged_atoms
