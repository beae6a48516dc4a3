-- The rows of the first ligand of each state.
-- uses: topology_ligand_rows
SELECT topology_id, atom_pos, state, resnr, atomname, charge
FROM topology_ligand_rows
QUALIFY resnr = min(resnr) OVER (PARTITION BY topology_id, state)
