-- The ATOM lines that are not 78 characters long.
SELECT DISTINCT structure_id, line_no, length(line) AS line_length
FROM pdb_lines
WHERE trim(line, E' \t') LIKE 'ATOM%' AND length(line) <> 78
