-- The summed charge of each topology beside the declared one.
-- uses: topology_atoms_scan
WITH declarations AS (
    SELECT topology_id, line_no, decimals[-1] AS declared
    FROM topology_line_tokens
    WHERE line_kind = 'comment' AND section = 'atoms' AND 'Total' IN tokens
    QUALIFY line_no = max(line_no) OVER (PARTITION BY topology_id)
)
SELECT topology_id, summed, declared,
    CASE WHEN line_no IS NULL THEN 'undeclared' WHEN declared IS NULL THEN 'unreadable'
        WHEN round(abs(declared - summed), 6) <= 0.001 THEN 'agrees' ELSE 'differs' END AS status
FROM (SELECT topology_id, round(sum(charge), 6) AS summed FROM topology_atoms_scan GROUP BY ALL)
LEFT JOIN declarations USING (topology_id)
