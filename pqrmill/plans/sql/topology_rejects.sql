-- The bad data lines of topology files.
-- uses: topology_atom_fields, term_line_fields, atom_types_scan, molecules_scan
SELECT topology_id, line_no, reason, line FROM topology_atom_fields WHERE reason IS NOT NULL
UNION ALL
SELECT topology_id, line_no, reason, line FROM term_line_fields WHERE reason IS NOT NULL
UNION ALL
SELECT topology_id, line_no,
    if(len(tokens) < if(section = 'atomtypes', 7, 2), 'too_short', 'bad_number'), line
FROM topology_line_tokens
ANTI JOIN atom_types_scan USING (topology_id, line_no)
ANTI JOIN molecules_scan USING (topology_id, line_no)
WHERE line_kind = 'data' AND section IN ('atomtypes', 'moleculetype')
