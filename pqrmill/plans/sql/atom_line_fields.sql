-- Every distinct atom line with its fields, and the reason if it is bad.
WITH cut AS (
    SELECT DISTINCT *, list_transform(
        [line[7:11], line[31:38], line[39:46], line[47:54], line[55:60], line[61:66]],
        lambda field: trim(field, E' \t')) AS fields
    FROM pdb_lines
    WHERE regexp_matches(line, '^[ \t]*(ATOM|HETATM)')
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]{1,18}')
            THEN fields[1]::BIGINT END AS atom_id,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE))
                    THEN TRY_CAST(field AS DOUBLE) END) AS numbers,
        trim(line, E' \t') LIKE 'ATOM%' AS is_atom
    FROM cut
)
SELECT structure_id, line_no, line, sent_at,
    row_number() OVER (PARTITION BY structure_id ORDER BY line_no) - 1 AS atom_pos,
    trim(line[1:6], E' \t') AS records,
    atom_id,
    trim(line[13:16], E' \t') AS atom_name,
    trim(line[18:20], E' \t') AS residue_name,
    trim(line[23:27], E' \t') AS residue_number,
    numbers[2] AS x, numbers[3] AS y, numbers[4] AS z,
    CASE WHEN is_atom THEN numbers[5] END AS occupancy,
    CASE WHEN is_atom THEN numbers[6] END AS temperature,
    trim(line[77:78], E' \t') AS atom_symbol,
    CASE WHEN length(line) < 54 THEN 'too_short'
        WHEN atom_id IS NULL OR list_count(numbers[2:4]) < 3 THEN 'bad_number' END AS reason
FROM parsed
