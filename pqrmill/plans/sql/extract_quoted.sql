-- The quoted parts of every note.
SELECT structure_id, generate_subscripts(parts, 1) AS match_no, unnest(parts) AS quoted
FROM (SELECT structure_id, regexp_extract_all(note, '"(.*?)"', 1) AS parts FROM job_manifest)
