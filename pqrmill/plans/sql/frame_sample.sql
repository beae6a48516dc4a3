-- Every tenth frame of each charge state of each run, with its weight.
-- uses: protonation_state, run_frames
WITH frames AS (
    SELECT structure_id, run_id, frame_no, count(*) FILTER (state = 'protonated') AS n_protonated
    FROM run_frames LEFT JOIN protonation_state USING (structure_id)
    GROUP BY ALL
), picked AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, n_protonated) AS size
    FROM frames
    QUALIFY row_number() OVER (PARTITION BY run_id, n_protonated ORDER BY frame_no) % 10 = 1
)
SELECT * EXCLUDE (size), size / count(*) OVER (PARTITION BY run_id, n_protonated) AS weight
FROM picked
