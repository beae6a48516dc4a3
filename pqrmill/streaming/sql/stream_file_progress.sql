-- The state of every upload.
WITH lines AS (
    SELECT *, min(line_no) FILTER (trim(line, E' \t') = 'END')
        OVER (PARTITION BY structure_id) AS end_line
    FROM (SELECT DISTINCT * FROM pdb_lines WHERE line_no >= 1)
)
SELECT structure_id, count(*) AS n_lines, max(line_no) - count(*) AS n_missing, end_line,
    CASE WHEN end_line IS NULL THEN 'open'
        WHEN count(*) FILTER (line_no <= end_line) = end_line THEN 'complete'
        ELSE 'holes' END AS status,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM lines
GROUP BY structure_id, end_line
