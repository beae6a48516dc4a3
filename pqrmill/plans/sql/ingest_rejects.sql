-- The bad lines of all three formats.
-- uses: atom_line_fields, topology_rejects, forcefield_line_fields
SELECT 'pdb' AS source, structure_id AS file_id, line_no, reason, line
FROM atom_line_fields WHERE reason IS NOT NULL
UNION ALL
SELECT 'itp', * FROM topology_rejects
UNION ALL
SELECT 'ff', forcefield_id, line_no, reason, line
FROM forcefield_line_fields WHERE reason IS NOT NULL
