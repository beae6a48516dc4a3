-- The archived atoms, once each, with their position if it is finite.
SELECT DISTINCT *, CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z) THEN [x, y, z] END AS point
FROM structure_atoms
