-- The placed dihedrals by name and state.
-- uses: placed_terms
WITH steps AS (
    SELECT *, [points[2][i] - points[1][i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS u,
        [points[3][i] - points[2][i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS v,
        [points[4][i] - points[3][i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS w
    FROM placed_terms
    WHERE kind = 'dihedral'
), states AS (
    SELECT *, CASE
        WHEN round(degrees(acos(array_cosine_similarity(near, far))), 9) > 120 THEN 'trans'
        WHEN round(array_inner_product(u, far), 9) >= 0 THEN 'plus' ELSE 'minus' END AS state
    FROM (SELECT *, array_cross_product(u, v) AS near, array_cross_product(v, w) AS far FROM steps)
    WHERE round(sqrt(array_inner_product(near, near)), 9) > 0
        AND round(sqrt(array_inner_product(far, far)), 9) > 0
)
SELECT topology_id, array_to_string(names, '-') AS name,
    count(*) FILTER (state = 'trans') AS n_trans,
    count(*) FILTER (state = 'plus') AS n_plus, count(*) FILTER (state = 'minus') AS n_minus
FROM states
GROUP BY ALL
