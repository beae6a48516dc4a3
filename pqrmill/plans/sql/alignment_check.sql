-- The core positions at which structure and topology disagree.
-- uses: archived_atoms, archived_topology_atoms
WITH jobs AS (
    SELECT structure_id, topology_id
    FROM job_manifest
    SEMI JOIN structure_atoms USING (structure_id)
    SEMI JOIN topology_atoms USING (topology_id)
), found AS (
    SELECT structure_id, atom_pos, topology_id, atom_name AS structure_name
    FROM jobs JOIN archived_atoms USING (structure_id)
    WHERE residue_name = 'COR'
), expected AS (
    SELECT structure_id, atom_pos, topology_id, atomname AS topology_name
    FROM jobs JOIN archived_topology_atoms USING (topology_id)
    WHERE resname = 'COR'
)
SELECT * FROM found FULL JOIN expected USING (structure_id, atom_pos, topology_id)
WHERE structure_name IS DISTINCT FROM topology_name
