-- The good lines of the atoms sections.
-- uses: topology_atom_fields
SELECT * EXCLUDE (line_no, line, reason) FROM topology_atom_fields WHERE reason IS NULL
