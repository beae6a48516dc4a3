-- The spells in which a chloride ion touches one amine group.
-- uses: archived_atoms, run_frames
WITH touching AS (
    SELECT DISTINCT structure_id, ion.residue_number AS ion_number,
        amine.residue_number AS ligand_number
    FROM archived_atoms ion JOIN archived_atoms amine USING (structure_id)
    WHERE ion.residue_name = 'CL' AND amine.residue_name = 'APT' AND amine.atom_name = 'N'
        AND round(list_distance(ion.point, amine.point), 9) <= 4
), spells AS (
    SELECT *, frame_rank
        - row_number() OVER (PARTITION BY run_id, ion_number, ligand_number ORDER BY frame_no)
            AS spell
    FROM touching JOIN run_frames USING (structure_id)
)
SELECT run_id, ion_number, ligand_number, min(frame_no) AS first_frame, max(frame_no) AS last_frame,
    count(*) AS n_frames
FROM spells
GROUP BY run_id, ion_number, ligand_number, spell
