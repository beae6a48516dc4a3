-- The placed bonds of unsound length.
-- uses: placed_terms
SELECT structure_id, term_no, numbers[1] AS ai, numbers[2] AS aj,
    round(list_distance(points[1], points[2]), 9) AS length,
    CASE WHEN length < 0.7 THEN 'short' WHEN length > 2.2 THEN 'long' END AS problem
FROM placed_terms
WHERE kind = 'bond' AND problem IS NOT NULL
