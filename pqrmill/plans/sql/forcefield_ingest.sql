-- The good force-field lines as entries.
-- uses: forcefield_line_fields
SELECT * EXCLUDE (line, reason) FROM forcefield_line_fields WHERE reason IS NULL
