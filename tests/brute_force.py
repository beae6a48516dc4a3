"""Single-machine reference implementations of the jobs that cannot be expressed in SQL.

Each takes a corpus directory and returns the job's rows as tuples, in any order.
"""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import numpy as np

from pqrmill import statements
from tests.compare import connect


def fetch(data_dir, query: str, *statement_names: str) -> list[tuple]:
    """Materialize the named SQL statements as tables, then run the query and return its rows."""
    conn = connect(data_dir)
    for name in statement_names:
        conn.execute(f"CREATE TABLE {name} AS {statements.load(name)}")
    return conn.execute(query).fetchall()


def group_by_first(rows) -> dict:
    """Group rows by their first value, collecting the remaining values as tuples."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def bfs_distances(adjacency: dict, start, without=()) -> dict:
    """Return the hop count from `start` to each reachable node, skipping the edge `without`."""
    depth, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in depth and (node, neighbour) != without:
                depth[neighbour] = depth[node] + 1
                queue.append(neighbour)
    return depth


def neighbours(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def ring_size(adjacency: dict, a, b) -> int | None:
    path_length = bfs_distances(adjacency, a, without=(a, b)).get(b)
    return path_length and path_length + 1


def colour_refinement_classes(adjacency: dict, colours: dict) -> dict:
    """Map each node to the smallest node in its equivalence class under colour refinement."""
    while True:
        representatives = {}
        refined = {
            node: representatives.setdefault(
                (
                    colours[node],
                    *sorted(colours[neighbour] for neighbour in adjacency[node]),
                ),
                node,
            )
            for node in sorted(colours)
        }
        if refined == colours:
            return colours
        colours = refined


def superpose(core: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Centre a core and rotate it onto a centred target using Horn's quaternion method."""
    core = core - core.mean(axis=0)
    cov = core.T @ target
    skew = np.array(
        [cov[1, 2] - cov[2, 1], cov[2, 0] - cov[0, 2], cov[0, 1] - cov[1, 0]]
    )
    trace = np.trace(cov)
    matrix = np.block([[trace, skew], [skew[:, None], cov + cov.T - trace * np.eye(3)]])
    scalar, *axis = np.linalg.eigh(matrix).eigenvectors[:, -1]
    return core + 2 * np.cross(axis, np.cross(axis, core) + scalar * core)


def _interval_union_lengths(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the length of the union of each row's intervals."""
    starts = np.sort(starts, axis=-1)
    ends = np.sort(ends, axis=-1)
    overlaps = np.maximum(ends[..., :-1] - starts[..., 1:], 0)
    return (ends - starts).sum(axis=-1) - overlaps.sum(axis=-1)


def sliced_area(
    centres: np.ndarray, radii: np.ndarray, n_slices: int = 60
) -> np.ndarray:
    """Compute each sphere's exposed area from its slices' exact exposed arcs (Lee-Richards)."""
    areas = []
    for centre, radius in zip(centres, radii):
        distances = np.linalg.norm(centres - centre, axis=1)
        is_neighbour = (distances < radii + radius) & (
            (distances > 0) | (radii > radius)
        )
        (x, y, z), neighbour_radii = (centres[is_neighbour] - centre).T, radii[
            is_neighbour
        ]
        heights = radius * ((np.arange(n_slices)[:, None] + 0.5) * 2 / n_slices - 1)
        slice_radii = np.sqrt(radius**2 - heights**2)
        xy_dist = np.hypot(x, y) + 1e-12
        cosine = (
            slice_radii**2 + xy_dist**2 + (heights - z) ** 2 - neighbour_radii**2
        ) / (2 * slice_radii * xy_dist)
        half_angle, azimuth = np.tile(np.arccos(cosine.clip(-1, 1)), 3), np.arctan2(
            y, x
        )
        azimuth = np.concatenate([azimuth - 2 * np.pi, azimuth, azimuth + 2 * np.pi])
        arcs = ((azimuth + sign * half_angle).clip(-np.pi, np.pi) for sign in (-1, 1))
        areas.append(
            2 * radius**2 * (2 * np.pi - _interval_union_lengths(*arcs).mean())
        )
    return np.array(areas)


def sliced_volume(centres: np.ndarray, radii: np.ndarray, step: float = 0.15) -> float:
    """Estimate the volume of a union of spheres from exact chords along a fine grid of lines."""
    offsets = np.arange(-int(radii.max() / step) - 1, int(radii.max() / step) + 2)
    grid = np.rint(centres[:, None, :2] / step) + list(
        itertools.product(offsets, offsets)
    )
    half_chord_sq = radii[:, None] ** 2 - (
        (grid * step - centres[:, None, :2]) ** 2
    ).sum(axis=2)
    sphere_idx, _ = intersections = np.nonzero(half_chord_sq > 0)
    line_idx = np.unique(grid[intersections] @ [1e7, 1], return_inverse=True)[1]
    # Offset each grid line along z so that a single interval union covers all of them.
    midpoint = centres[sphere_idx, 2] + line_idx * (
        np.ptp(centres[:, 2]) + 3 * radii.max()
    )
    half_chord = np.sqrt(half_chord_sq[intersections])
    return (
        _interval_union_lengths(midpoint - half_chord, midpoint + half_chord) * step**2
    )


def _zero_if_noise(value: float, threshold: float) -> float:
    return float(value) if abs(value) >= threshold else 0.0


def naming_rules_ingest(data_dir):
    def get_text(element, tag):
        return (element.findtext(tag) or "").strip(" \t\r\n") or None

    for forcefield, document in fetch(data_dir, "FROM naming_files"):
        try:
            root = ElementTree.fromstring(document)
        except ElementTree.ParseError:
            continue
        for rule_no, rule in enumerate(root.findall("residue"), 1):
            rule_fields = [
                get_text(rule, tag) for tag in ("name", "useresname", "exclud")
            ]
            aliases = [
                (number, get_text(alias, "name"), get_text(alias, "useatomname"))
                for number, alias in enumerate(rule.findall("atom"), 1)
            ]
            for alias_no, *names in aliases or [(0, None, None)]:
                yield forcefield, rule_no, alias_no, *rule_fields, *names


def _match_alias_rules(rules: list[tuple], residue: str, atom: str):
    for rule_no, aliases in group_by_first(rules).items():
        _, pattern, new_residue, excluded, *_ = aliases[0]
        try:
            match = pattern and residue != excluded and re.fullmatch(pattern, residue)
        except re.error:
            continue
        if match:
            captured = (match.groups("") or [""])[0]
            candidates = [
                (number, new) for number, *_, old, new in aliases if old == atom
            ]
            for alias_no, new_atom in candidates or [(0, None)]:
                residue_alias = new_residue and new_residue.replace("$group", captured)
                yield rule_no, alias_no, residue_alias, new_atom


def _iter_names_with_candidates(data_dir):
    query = """
        SELECT forcefield_id, residue_name, atom_name, list((structure_id, atom_pos))
        FROM archived_atoms JOIN job_manifest USING (structure_id)
        WHERE forcefield_id IS NOT NULL GROUP BY ALL"""
    rules = group_by_first(naming_rules_ingest(data_dir))
    for forcefield, residue, atom, atom_keys in fetch(
        data_dir, query, "archived_atoms"
    ):
        yield forcefield, residue, atom, atom_keys, list(
            _match_alias_rules(rules[forcefield], residue, atom)
        )


def alias_candidates(data_dir):
    for *_, atom_keys, candidates in _iter_names_with_candidates(data_dir):
        yield from (key + candidate for key in atom_keys for candidate in candidates)


def alias_radius_recovery(data_dir):
    query = "SELECT (forcefield_id, resname, atom_name), radius FROM forcefield_ingest"
    radii_by_key = dict(group_by_first(fetch(data_dir, query, "forcefield_ingest")))
    for forcefield, residue, atom, atom_keys, candidates in _iter_names_with_candidates(
        data_dir
    ):
        if residue != "COR" and (forcefield, residue, atom) not in radii_by_key:
            residues = {residue} | {candidate[2] for candidate in candidates}
            atom_names = {atom} | {candidate[3] for candidate in candidates}
            lookup_keys = itertools.product([forcefield], residues, atom_names)
            radii = {
                radius for key in lookup_keys for (radius,) in radii_by_key.get(key, [])
            }
            unique_radius = min(radii) if len(radii) == 1 else None
            yield forcefield, residue, atom, len(atom_keys), len(radii), unique_radius


def smallest_rings(data_dir):
    for topology, edges in group_by_first(
        fetch(data_dir, "FROM bond_links", "bond_links")
    ).items():
        adjacency = neighbours(edges)
        yield from (
            (topology, a, b, ring_size(adjacency, a, b)) for a, b in edges if a < b
        )


def equivalent_atoms(data_dir):
    edges = group_by_first(fetch(data_dir, "FROM bond_links", "bond_links"))
    query = """
        SELECT DISTINCT ON (topology_id, atomnr) topology_id, atomnr, atomtype, finite_charge
        FROM archived_topology_atoms ORDER BY atom_pos"""
    for topology, nodes in group_by_first(
        fetch(data_dir, query, "archived_topology_atoms")
    ).items():
        classes = colour_refinement_classes(
            neighbours(edges[topology]), {n: atom_type for n, atom_type, _ in nodes}
        )
        members = group_by_first(
            (classes[atom_no], charge) for atom_no, _, charge in nodes
        )
        for atom_no, representative in classes.items():
            charges = [
                charge for (charge,) in members[representative] if charge is not None
            ]
            charge_range = round(max(charges) - min(charges), 6) if charges else None
            yield topology, atom_no, representative, len(
                members[representative]
            ), charge_range


def unwrap_molecules(data_dir):
    query = """
        SELECT (structure_id, box_edge), positions, points
        FROM placed_terms JOIN archived_terms USING (topology_id, kind, term_no)
        JOIN job_manifest USING (structure_id)
        WHERE kind = 'bond' AND isfinite(box_edge) AND box_edge > 0"""
    structures = group_by_first(
        fetch(data_dir, query, "placed_terms", "archived_terms")
    )
    for (structure, box_edge), bonds in structures.items():
        adjacency = neighbours(positions for positions, _ in bonds)
        coords = {
            pos: np.array(xyz)
            for positions, points in bonds
            for pos, xyz in zip(positions, points)
        }
        shift = {}
        for root in sorted(adjacency):
            depth = {} if root in shift else bfs_distances(adjacency, root)
            for pos in depth:
                shift[pos] = np.zeros(3)
                if pos != root:
                    parent = min(
                        node for node in adjacency[pos] if depth[node] < depth[pos]
                    )
                    shift[pos] = shift[parent] + np.floor(
                        (coords[parent] - coords[pos]) / box_edge + 0.5
                    )
                unwrapped = np.round(coords[pos] + shift[pos] * box_edge, 6)
                yield structure, pos, root, *unwrapped, bool(shift[pos].any())


def _load_run_frames(data_dir) -> dict:
    """Map each run to its ordered frames, as (structure ID, frame number, core coordinates).

    Core coordinates are keyed by atom position and name.
    """
    query = """
        SELECT run_id, structure_id, frame_no,
            list(((atom_pos, atom_name), point) ORDER BY atom_pos) FILTER (residue_name = 'COR')
        FROM run_frames JOIN archived_atoms USING (structure_id) GROUP BY ALL ORDER BY frame_no"""
    rows = fetch(data_dir, query, "run_frames", "archived_atoms")
    return group_by_first((*frame, dict(core or [])) for *frame, core in rows)


def frame_rmsd(data_dir):
    for run, frames in _load_run_frames(data_dir).items():
        reference = frames[0][2]
        for structure, frame_no, core in frames:
            common_keys = [key for key in core if core[key] and reference.get(key)]
            pairs = np.array([(core[key], reference[key]) for key in common_keys])
            rmsd = None
            if len(pairs) >= 3:
                target = pairs[:, 1] - pairs[:, 1].mean(axis=0)
                squared_distances = (
                    (superpose(pairs[:, 0], target) - target) ** 2
                ).sum(axis=1)
                rmsd = _zero_if_noise(math.sqrt(squared_distances.mean()), 0.001)
            yield structure, run, frame_no, len(pairs), rmsd


def iter_comparable_cores(data_dir, min_frames: int):
    for run, frames in _load_run_frames(data_dir).items():
        valid_cores = [
            core for *_, core in frames if len(core) >= 3 and all(core.values())
        ]
        coords = np.array(
            [
                list(core.values())
                for core in valid_cores
                if core.keys() == valid_cores[0].keys()
            ]
        )
        if len(coords) >= min_frames:
            yield run, list(valid_cores[0]), coords - coords.mean(axis=1, keepdims=True)


def mean_structure(data_dir):
    for run, atom_keys, cores in iter_comparable_cores(data_dir, 2):
        mean, max_shift = cores[0], math.inf
        while max_shift > 1e-7:
            aligned = np.array([superpose(core, mean) for core in cores])
            max_shift = np.linalg.norm(aligned.mean(axis=0) - mean, axis=1).max()
            mean = aligned.mean(axis=0)
        rmsf = np.sqrt(((aligned - mean) ** 2).sum(axis=2).mean(axis=0))
        for key, centroid_distance, atom_rmsf in zip(
            atom_keys, np.linalg.norm(mean, axis=1), rmsf
        ):
            yield run, *key, len(cores), _zero_if_noise(
                centroid_distance, 0.001
            ), _zero_if_noise(atom_rmsf, 0.001)


def displacements(cores: np.ndarray) -> np.ndarray:
    vectors = np.array([superpose(core, cores[0]).ravel() for core in cores])
    return vectors - vectors.mean(axis=0)


def core_motion_modes(data_dir):
    for run, _, cores in iter_comparable_cores(data_dir, 5):
        variances = np.linalg.svdvals(displacements(cores)) ** 2 / len(cores)
        for mode_no, variance in enumerate(variances[:3], 1):
            variance = _zero_if_noise(variance, 1e-6)
            yield run, mode_no, len(
                cores
            ), variance, variance and variance / variances.sum()


def _bisect_root(increasing_func, low: float = -1e4, high: float = 1e4) -> float:
    for _ in range(64):
        middle = (low + high) / 2
        low, high = (low, middle) if increasing_func(middle) > 0 else (middle, high)
    return low


def fit_logistic(x: np.ndarray, protonated: np.ndarray) -> tuple[float, float]:
    """Fit an L2-regularised logistic regression by nested bisection on the loss gradient."""

    def compute_residuals(a, b):
        return (1 + np.tanh((a + b * x) / 2)) / 2 - protonated

    def solve_intercept(b):
        return _bisect_root(lambda a: compute_residuals(a, b).sum() + a)

    b = _bisect_root(lambda b: compute_residuals(solve_intercept(b), b) @ x + b)
    return solve_intercept(b), b


def titration_fit(data_dir):
    query = """
        SELECT topology_id, ph, state = 'protonated'
        FROM protonation_state JOIN job_manifest USING (structure_id)
        WHERE state <> 'dropped' AND topology_id IS NOT NULL AND isfinite(ph)"""
    for topology, ligands in group_by_first(
        fetch(data_dir, query, "protonation_state")
    ).items():
        ph, protonated = np.array(ligands).T
        a, b = (
            _zero_if_noise(value, 1e-6) for value in fit_logistic(ph - 7, protonated)
        )
        n_ph = len(Counter(ph))
        yield topology, len(ph), n_ph, a, b, (
            7 - a / b if n_ph >= 2 and b < -0.05 else None
        )
