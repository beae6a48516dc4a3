-- The archived topology atoms, once each.
SELECT DISTINCT *, CASE WHEN isfinite(charge) THEN charge END AS finite_charge FROM topology_atoms
