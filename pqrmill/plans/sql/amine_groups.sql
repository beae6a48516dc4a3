-- The placed nitrogens of the ligands that have a state.
-- uses: protonation_state
SELECT structure_id, atom_pos, residue_number, state, point
FROM archived_atoms JOIN protonation_state USING (structure_id, residue_number)
WHERE residue_name = 'APT' AND atom_name = 'N' AND point IS NOT NULL AND state <> 'dropped'
