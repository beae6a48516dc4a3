-- Every topology line that is not blank, with its tags and parsed tokens.
WITH kinds AS (
    SELECT DISTINCT *, trim(line, E' \t') AS text,
        CASE text[1] WHEN '[' THEN 'header' WHEN ';' THEN 'comment' WHEN '#' THEN 'directive'
            ELSE 'data' END AS line_kind,
        list_filter(regexp_split_to_array(text, '[ \t]+'),
            lambda piece: piece NOT IN (';', '#', ':', '...')) AS tokens
    FROM itp_lines
    WHERE trim(line, E' \t') <> ''
), blocks AS (
    SELECT *, count(*) FILTER (line_kind = 'header')
        OVER (PARTITION BY topology_id ORDER BY line_no) AS block_no
    FROM kinds
)
SELECT * EXCLUDE (text),
    first(CASE WHEN line_kind = 'header' THEN trim(split_part(text[2:], ']', 1), E' \t') END)
        OVER block AS section,
    section IS NOT DISTINCT FROM 'dihedrals'
        AND bool_or(line_kind <> 'header' AND 'impropers' IN tokens) OVER block AS improper,
    list_transform(tokens, lambda token:
        CASE WHEN regexp_full_match(token, '[+-]?[0-9]{1,18}') THEN token::BIGINT END) AS integers,
    list_transform(tokens, lambda token: CASE
        WHEN regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(token AS DOUBLE)) THEN TRY_CAST(token AS DOUBLE) END) AS decimals
FROM blocks
WINDOW block AS (PARTITION BY topology_id, block_no ORDER BY line_no)
