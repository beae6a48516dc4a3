-- The good bonds, angles and proper dihedrals.
-- uses: term_line_fields
SELECT * EXCLUDE (line_no, line, reason) FROM term_line_fields WHERE reason IS NULL
