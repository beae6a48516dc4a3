-- The delivered core and intact-ligand atoms with what their inputs give them.
-- uses: structure_ingest, topology_atoms_scan, listed_radii
WITH atoms AS (
    SELECT *, count(*) OVER (PARTITION BY structure_id, residue_name, residue_number) AS size
    FROM structure_ingest JOIN job_manifest USING (structure_id)
    QUALIFY residue_name = 'COR' OR (residue_name = 'APT' AND size IN (12, 13))
), templates AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY topology_id, resnr) AS size
        FROM topology_atoms_scan WHERE resname = 'APT')
    QUALIFY resnr = min(resnr) OVER (PARTITION BY topology_id, size)
), charged AS (
    SELECT *,
        residue_name = 'APT' AND NOT EXISTS (
            SELECT 1 FROM templates t
            WHERE t.topology_id = atoms.topology_id AND t.size = atoms.size
        ) AS lacks_template,
        CASE WHEN residue_name = 'COR' THEN (
            SELECT CASE WHEN count(DISTINCT t.charge) = 1 THEN min(t.charge) END
            FROM topology_atoms_scan t
            WHERE t.topology_id = atoms.topology_id AND t.atomnr = atoms.atom_id
        ) ELSE (
            SELECT CASE WHEN count(DISTINCT t.charge) = 1 THEN min(t.charge) END
            FROM templates t
            WHERE t.topology_id = atoms.topology_id AND t.size = atoms.size
                AND t.atomname = atoms.atom_name
        ) END AS charge,
        CASE WHEN residue_name = 'COR' THEN (
            SELECT atomtype FROM topology_atoms_scan t
            WHERE t.topology_id = atoms.topology_id AND t.atom_pos = atoms.atom_pos
        ) ELSE atom_name END AS lookup_name
    FROM atoms
)
SELECT * FROM charged LEFT JOIN listed_radii USING (forcefield_id, residue_name, lookup_name)
