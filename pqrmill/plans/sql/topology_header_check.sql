-- The comments that are no allowed header of their section.
-- uses: topology_line_tokens
WITH comments AS (
    SELECT *, coalesce(array_to_string(tokens, ' '), '') AS text,
        bool_or(text = 'ai aj funct r k name')
            OVER (PARTITION BY topology_id, section ORDER BY line_no) AS long_form_seen
    FROM topology_line_tokens
    WHERE line_kind = 'comment' AND NOT improper
)
SELECT topology_id, line_no, section, text AS tokens
FROM comments
WHERE (section = 'moleculetype' OR 'Total' NOT IN comments.tokens) AND NOT CASE section
    WHEN 'moleculetype' THEN text = 'Name nrexcl'
    WHEN 'atoms' THEN text = 'atomnr atomtype resnr resname atomname chargegrp charge mass element'
    WHEN 'bonds' THEN text = if(long_form_seen, 'ai aj funct r k name', 'ai aj typ cmt name')
    WHEN 'angles' THEN text IN ('ai aj ak typ cmt name', 'ai aj ak funct theta cth name')
    WHEN 'dihedrals'
        THEN text IN ('ai aj ak ah typ cmt name', 'ai aj ak ah funct C0 C1 C2 C3 C4 C5 name')
    ELSE true END
