-- Every force-field data line with its fields, and the reason if it is bad.
WITH cut AS (
    SELECT DISTINCT *, string_split(trim(line, E' \t'), E'\t') AS fields
    FROM forcefield_lines
    WHERE length(trim(line, E' \t')) >= 2 AND trim(line, E' \t') NOT LIKE '#%'
), parsed AS (
    SELECT *, list_transform([trim(fields[3], ' '), trim(fields[4], ' ')], lambda field: CASE
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END) AS numbers
    FROM cut
)
SELECT forcefield_id, line_no, line, fields[1] AS resname, fields[2] AS atom_name,
    numbers[1] AS charge, numbers[2] AS radius, fields[5] AS atom_type,
    CASE WHEN len(fields) < 5 THEN 'too_short'
        WHEN list_count(numbers) < 2 THEN 'bad_number' END AS reason
FROM parsed
