-- The atoms of different residues less than 1.2 angstroms apart.
-- uses: archived_atoms
WITH atoms AS (SELECT *, floor(x / 1.25) AS slab FROM archived_atoms WHERE point IS NOT NULL)
SELECT structure_id, a.atom_pos AS pos_a, b.atom_pos AS pos_b,
    a.residue_name AS residue_a, b.residue_name AS residue_b,
    round(list_distance(a.point, b.point), 9) AS distance
FROM (SELECT DISTINCT * REPLACE (slab + unnest([-1, 0, 1]) AS slab) FROM atoms) a
JOIN atoms b USING (structure_id, slab)
WHERE a.atom_pos < b.atom_pos AND abs(a.y - b.y) < 1.25 AND distance < 1.2
    AND (a.residue_name <> b.residue_name OR a.residue_number <> b.residue_number)
