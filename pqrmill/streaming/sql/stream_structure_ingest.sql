-- The good atom lines with the time at which they were sent.
-- uses: atom_line_fields
SELECT * EXCLUDE (line, sent_at, atom_pos, reason), sent_at
FROM atom_line_fields
WHERE reason IS NULL
