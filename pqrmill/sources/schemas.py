"""Schemas of the input tables and of the result tables used by downstream jobs."""

SCHEMAS = {
    "job_manifest": (
        "structure_id bigint, topology_id bigint, forcefield_id bigint, run_id bigint, "
        "frame_no bigint, ph double, box_edge double, pdb_file string, itp_file string, "
        "ff_file string, note string, submitted_at timestamp"
    ),
    "manifest_changes": (
        "change_id bigint, structure_id bigint, change_kind string, topology_id bigint, "
        "forcefield_id bigint, changed_at timestamp"
    ),
    "file_listing": "file_path string, size_bytes bigint, modified_at timestamp",
    "pdb_lines": "structure_id bigint, line_no bigint, line string, sent_at timestamp",
    "itp_lines": "topology_id bigint, line_no bigint, line string",
    "forcefield_lines": "forcefield_id bigint, line_no bigint, line string",
    "naming_files": "forcefield_id bigint, names_xml string",
    "structure_atoms": (
        "structure_id bigint, atom_pos bigint, records string, atom_id bigint, atom_name string, "
        "residue_name string, residue_number string, x double, y double, z double, "
        "occupancy double, temperature double, atom_symbol string"
    ),
    "topology_atoms": (
        "topology_id bigint, atom_pos bigint, atomnr bigint, atomtype string, resnr string, "
        "resname string, atomname string, chargegrp bigint, charge double, mass double, "
        "element string"
    ),
    "bonded_terms": (
        "topology_id bigint, kind string, term_no bigint, ai bigint, aj bigint, ak bigint, "
        "ah bigint, typ bigint"
    ),
}
RESULT_SCHEMAS = {
    "structure_atoms": SCHEMAS["structure_atoms"],
    "topology_atoms": SCHEMAS["topology_atoms"],
    "atomtypes": (
        "topology_id bigint, line_no bigint, name string, atom_nr bigint, mass double, "
        "charge double, ptype string, sigma double, epsilon double"
    ),
    "molecules": "topology_id bigint, line_no bigint, name string, nrexcl bigint",
    "bonds": (
        "topology_id bigint, term_no bigint, ai bigint, aj bigint, typ bigint, cmt string, "
        "name string"
    ),
    "angles": (
        "topology_id bigint, term_no bigint, ai bigint, aj bigint, ak bigint, typ bigint, "
        "cmt string, name string"
    ),
    "dihedrals": (
        "topology_id bigint, term_no bigint, ai bigint, aj bigint, ak bigint, ah bigint, "
        "typ bigint, cmt string, name string"
    ),
    "forcefield_entries": (
        "forcefield_id bigint, line_no bigint, resname string, atom_name string, charge double, "
        "radius double, atom_type string"
    ),
    "naming_rules": (
        "forcefield_id bigint, rule_no bigint, alias_no bigint, pattern string, "
        "useresname string, exclud string, atom_name string, useatomname string"
    ),
    "rejects": "source string, file_id bigint, line_no bigint, reason string, line string",
    "pqr_atoms": (
        "structure_id bigint, atom_pos bigint, records string, atom_id bigint, atom_name string, "
        "residue_name string, chain_id string, residue_number string, x double, y double, "
        "z double, charge double, radius double"
    ),
    "repaired_atoms": (
        "structure_id bigint, atom_pos bigint, repair string, old_atom_name string, "
        "old_atom_id bigint, new_atom_name string, new_atom_id bigint, new_atom_pos bigint"
    ),
    "completed_ligands": SCHEMAS["structure_atoms"]
    + ", parent_pos bigint, added boolean",
    "applied_inputs": (
        "structure_id bigint, topology_id bigint, forcefield_id bigint, structure_commit bigint, "
        "topology_commit bigint, radii_digest bigint"
    ),
    "current_files": "structure_id bigint, path string, sha256 string",
    "superseded_files": "structure_id bigint, path string",
    "pqr_files": (
        "structure_id bigint, pqr_file string, path string, n_lines bigint, n_bytes bigint, "
        "sha256 string"
    ),
}


def get_column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's DDL schema strings into a mapping of column name to type."""
    return dict(field.split() for field in schema.split(","))


def get_column_names(table: str) -> list[str]:
    """Return the column names of a declared table, in schema order."""
    return list(get_column_types((SCHEMAS | RESULT_SCHEMAS)[table]))
