-- The core atom nearest to each ligand root.
-- uses: archived_atoms
SELECT root.structure_id, root.atom_pos, root.residue_number,
    core.atom_pos AS anchor_pos, core.atom_name AS anchor_name,
    round(list_distance(root.point, core.point), 9) AS distance,
    coalesce(distance <= 2.2, false) AS grafted
FROM archived_atoms root
LEFT JOIN (SELECT * FROM archived_atoms WHERE residue_name = 'COR' AND point IS NOT NULL) core
    USING (structure_id)
WHERE root.residue_name = 'APT' AND root.atom_name = 'C1' AND root.point IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY root.structure_id, root.atom_pos ORDER BY distance, core.atom_pos) = 1
