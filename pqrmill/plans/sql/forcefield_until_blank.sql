-- The entries that no blank line precedes.
-- uses: forcefield_ingest
SELECT * FROM forcefield_ingest entry
WHERE NOT EXISTS (
    SELECT 1 FROM forcefield_lines blank
    WHERE blank.forcefield_id = entry.forcefield_id AND blank.line_no < entry.line_no
        AND trim(blank.line, E' \t') = '')
