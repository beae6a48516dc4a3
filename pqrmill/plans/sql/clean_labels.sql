-- Every note as a plain label, with and without its dots.
SELECT structure_id,
    array_to_string(regexp_extract_all(note, '[A-Za-z0-9]+'), '_') AS label,
    array_to_string(regexp_extract_all(replace(note, '.', ''), '[A-Za-z0-9]+'), '_')
        AS dotless_label
FROM job_manifest
