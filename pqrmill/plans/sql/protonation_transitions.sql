-- The switches and stays of each ligand along its run.
-- uses: protonation_state, run_frames
WITH sightings AS (
    SELECT *, state <> lag(state) OVER (PARTITION BY run_id, residue_number ORDER BY frame_no)
        AS switched
    FROM protonation_state JOIN run_frames USING (structure_id)
    WHERE state <> 'dropped'
), stays AS (
    SELECT *, count(*) FILTER (switched)
        OVER (PARTITION BY run_id, residue_number ORDER BY frame_no) AS stay
    FROM sightings
)
SELECT run_id, residue_number, count(*) AS n_observed,
    count(*) FILTER (state = 'protonated') AS n_protonated, max(stay) AS n_switches,
    max(stay_length) AS longest_stay
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, residue_number, stay) AS stay_length FROM stays)
GROUP BY ALL
