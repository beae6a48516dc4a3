-- How far each superseded copy of a frame differs from the kept one.
-- uses: archived_atoms, run_frames
WITH pairs AS (
    SELECT job.structure_id, run_id, frame_no, kept.structure_id AS kept_id
    FROM job_manifest job JOIN run_frames kept USING (run_id, frame_no)
    WHERE job.structure_id <> kept.structure_id
        AND job.structure_id IN (SELECT structure_id FROM structure_atoms)
), contents AS (
    SELECT structure_id AS side, atom_pos, (atom_name, residue_name, residue_number,
        [CASE WHEN isfinite(part) THEN part END FOR part IN [x, y, z]]) AS content
    FROM archived_atoms
), positions AS (
    SELECT structure_id, atom_pos, count(*) = 1 OR count(DISTINCT content) = 2 AS differs
    FROM (SELECT structure_id, unnest([structure_id, kept_id]) AS side FROM pairs)
    JOIN contents USING (side)
    GROUP BY ALL
)
SELECT structure_id, run_id, frame_no, kept_id, count(*) FILTER (differs) AS n_differing,
    NOT bool_or(differs) AS identical
FROM pairs JOIN positions USING (structure_id)
GROUP BY ALL
