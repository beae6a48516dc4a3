-- Every line that is a bonded term, and the reason if it is bad.
-- uses: topology_line_tokens, topology_atoms_scan
WITH terms AS (
    SELECT *, section[:-2] AS kind,
        list_position(['bonds', 'angles', 'dihedrals'], section) + 1 AS arity,
        integers[1:arity] AS numbers,
        row_number() OVER (PARTITION BY topology_id, section ORDER BY line_no) AS term_no
    FROM topology_line_tokens
    WHERE line_kind = 'data' AND section IN ('bonds', 'angles', 'dihedrals') AND NOT improper
), ends AS (
    SELECT topology_id, line_no, slot, count(atom_pos) AS n_rows, min(atomname) AS atomname
    FROM (SELECT *, unnest(numbers) AS atomnr, generate_subscripts(numbers, 1) AS slot FROM terms)
    LEFT JOIN topology_atoms_scan USING (topology_id, atomnr)
    GROUP BY ALL
), named AS (
    SELECT topology_id, line_no, min(n_rows) AS fewest, max(n_rows) AS most,
        string_agg(atomname, '-' ORDER BY slot) AS name
    FROM ends
    GROUP BY ALL
)
SELECT topology_id, line_no, line, kind, term_no,
    numbers[1] AS ai, numbers[2] AS aj, numbers[3] AS ak, numbers[4] AS ah,
    integers[arity + 1] AS typ, ';' AS cmt, name,
    CASE WHEN len(tokens) <= arity THEN 'too_short'
        WHEN list_count(integers[1:arity + 1]) <= arity THEN 'bad_number'
        WHEN fewest = 0 THEN 'unknown_atom'
        WHEN most > 1 THEN 'ambiguous_atom' END AS reason
FROM terms LEFT JOIN named USING (topology_id, line_no)
