-- The structure that counts for each frame of each run, with the frame's rank.
SELECT run_id, frame_no, max(structure_id) AS structure_id,
    row_number() OVER (PARTITION BY run_id ORDER BY frame_no) AS frame_rank
FROM job_manifest SEMI JOIN structure_atoms USING (structure_id)
WHERE run_id IS NOT NULL AND frame_no IS NOT NULL
GROUP BY run_id, frame_no
