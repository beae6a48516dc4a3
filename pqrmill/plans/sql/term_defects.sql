-- The first defect of each defective term.
-- uses: archived_terms
WITH compared AS (
    SELECT *, min(term_no) OVER (
        PARTITION BY topology_id, kind, greatest(numbers, list_reverse(numbers))) AS earliest
    FROM archived_terms
)
SELECT topology_id, kind, term_no,
    CASE WHEN fewest = 0 THEN 'unknown_atom' WHEN most > 1 THEN 'ambiguous_atom'
        WHEN list_unique(numbers) < len(numbers) THEN 'repeated_atom'
        WHEN earliest < term_no THEN 'duplicate' END AS defect,
    CASE WHEN defect = 'duplicate' THEN earliest END AS first_term_no
FROM compared
WHERE defect IS NOT NULL
