-- The good atom lines as typed rows.
-- uses: atom_line_fields
SELECT * EXCLUDE (line_no, line, sent_at, reason) FROM atom_line_fields WHERE reason IS NULL
