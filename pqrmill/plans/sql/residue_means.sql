-- The mean measures of each residue with an integer number.
-- uses: archived_atoms
SELECT structure_id, residue_number::BIGINT AS residue_no, count(*) AS n_atoms,
    round(avg(x) FILTER (isfinite(x)), 9) AS x,
    round(avg(y) FILTER (isfinite(y)), 9) AS y,
    round(avg(z) FILTER (isfinite(z)), 9) AS z,
    round(avg(occupancy) FILTER (isfinite(occupancy)), 9) AS occupancy,
    round(avg(temperature) FILTER (isfinite(temperature)), 9) AS temperature
FROM archived_atoms
WHERE regexp_full_match(residue_number, '[+-]?[0-9]{1,18}')
GROUP BY ALL
