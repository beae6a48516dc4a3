"""End-to-end conversion of typed tables or text: screening, charge and radius assignment."""

import dataclasses
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.operators.charges import assign_charges, build_charge_lookup
from pqrmill.operators.radii import assign_radii
from pqrmill.operators.screening import (
    rejection_reason,
    refused_structures,
    residue_drop_reason,
    screen_structures,
    summarise_parts,
    summarise_residues,
    summarise_topologies,
    merge_partial_summaries,
)
from pqrmill.particle import AMINE_SILICA, Particle
from pqrmill.scaling.chunks import deduplicate_in_chunks
from pqrmill.scaling.groups import lookup_join, union_all
from pqrmill.sources import forcefield, itp, pdb
from pqrmill.sources.records import summarize_files, materialize_records
from pqrmill.sources.schemas import get_column_names
from pqrmill.storage import materialize, materialize_all, run_concurrently

CONVERTED = "converted"
INPUT_ROLES = ("structure", "topology", "forcefield")


class Conversion:
    """Converts a typed atom table using a manifest and topologies.

    The atoms are scanned twice: once on construction to summarise their residues, and once to
    convert them. All validation runs on the summaries.
    """

    def __init__(
        self,
        atoms: DataFrame,
        manifest: DataFrame,
        topology_atoms: DataFrame,
        particle: Particle = AMINE_SILICA,
    ):
        self.atoms = atoms
        self.topology_atoms = topology_atoms
        self.particle = particle
        self._parts, topologies, self.charges = materialize_all(
            summarise_parts(atoms, particle),
            summarise_topologies(topology_atoms, particle),
            build_charge_lookup(topology_atoms, particle),
        )
        self.residues = materialize(merge_partial_summaries(self._parts))
        self.verdicts = screen_structures(self.residues, manifest, topologies, particle)

    def charged_atoms(self, among: DataFrame | None = None) -> DataFrame:
        """Return the converted atoms with their charges, preserving duplicate rows.

        If `among` is given, only the structures it lists are included.
        """
        accepted = self.verdicts.filter(rejection_reason().isNull())
        if among is not None:
            accepted = accepted.join(among, "structure_id", "left_semi")
        tables = self.atoms, self.residues, accepted, self.charges, self.topology_atoms
        return assign_charges(*tables, self.particle, self._parts)

    def sized_atoms(
        self, forcefield_entries: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Return `charged_atoms` with radius and chain added, preserving duplicate rows."""
        return assign_radii(
            self.charged_atoms(among), forcefield_entries, self.particle
        )

    def pqr_table(
        self, forcefield_entries: DataFrame, with_chunk: bool = False
    ) -> DataFrame:
        """Return one row per converted atom, with the columns of a PQR file.

        `with_chunk` keeps the `chunk` partitioning column, which lets `pqr_pieces` avoid a shuffle.
        """
        table = deduplicate_in_chunks(
            self.sized_atoms(forcefield_entries).select(*get_column_names("pqr_atoms"))
        )
        return table if with_chunk else table.drop("chunk")

    def refused(self) -> DataFrame:
        """Return the rejected structures with their `reason`."""
        return refused_structures(self.residues, self.verdicts)


@dataclasses.dataclass(frozen=True)
class Parameters:
    """Topology and force-field data, parsed once and reusable across conversions."""

    topology_records: DataFrame
    topologies: DataFrame
    charges: DataFrame
    forcefield_records: DataFrame
    forcefield_ids: DataFrame

    @classmethod
    def parse(
        cls,
        itp_lines: DataFrame,
        forcefield_lines: DataFrame,
        particle: Particle = AMINE_SILICA,
        stop_at_blank: bool = False,
    ) -> "Parameters":
        """Parse both formats and build the topology summaries and the charge lookup."""
        records, forcefield_records = run_concurrently(
            itp_lines.sparkSession,
            lambda: materialize_records(itp.atom_records(itp.tag_lines(itp_lines))),
            lambda: materialize_records(
                forcefield.parse_records(forcefield_lines, stop_at_blank)
            ),
        )
        files = summarize_files(itp_lines, records, "topology_id")
        files = files.select("topology_id", (F.col("n_bad") > 0).alias("bad_topology"))
        topologies, charges = materialize_all(
            files.join(
                summarise_topologies(itp.atoms(records), particle),
                "topology_id",
                "left",
            ),
            build_charge_lookup(itp.atoms(records), particle),
        )
        forcefield_ids = forcefield_lines.select("forcefield_id").distinct()
        return cls(records, topologies, charges, forcefield_records, forcefield_ids)

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Parameters":
        """Return a copy with `filter_fn` applied to each table that has a `topology_id`."""
        table_names = ("topology_records", "topologies", "charges")
        return dataclasses.replace(
            self, **{name: filter_fn(getattr(self, name)) for name in table_names}
        )


class TextConversion:
    """Converts raw text, additionally rejecting structures because of malformed lines.

    Structures are parsed on construction, concurrently with the call to `load_parameters`. If the
    structures to validate differ from those in `pdb_lines`, pass their ids as `structures`.

    `faults` optionally maps each of the `INPUT_ROLES` to the ids of unreadable files and the
    `reason`. Only structures that depend on such a file are rejected. If `outputs` is given, a
    structure is converted only if its `output` has no `obstacle` and is not shared with a
    convertible structure that has a higher id.
    """

    def __init__(
        self,
        pdb_lines: DataFrame,
        manifest: DataFrame,
        load_parameters: Callable[[], Parameters],
        particle: Particle = AMINE_SILICA,
        structures: DataFrame | None = None,
        outputs: DataFrame | None = None,
        faults: Mapping[str, DataFrame] | None = None,
        layout: str = "standard",
    ):
        def parse_structures() -> tuple[DataFrame, DataFrame]:
            records = materialize_records(pdb.read_records(pdb_lines, layout))
            return records, materialize(
                summarise_residues(pdb.atoms(records), particle)
            )

        self.manifest = manifest
        self.particle = particle
        self._outputs = outputs
        self._faults = faults or {}
        self._structure_ids = pdb_lines if structures is None else structures
        (self._records, self._residues), self._parameters = run_concurrently(
            pdb_lines.sparkSession, parse_structures, load_parameters
        )

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per input structure with its `status`, `atoms_in` and `atoms_out`.

        `detail` holds the read error of an unreadable input or the cause of a name collision.
        """
        topologies = self._parameters.topologies
        screening_results = screen_structures(
            self._residues, self.manifest, topologies, self.particle
        )
        forcefields = self._parameters.forcefield_ids.withColumn(
            "has_forcefield", F.lit(True)
        )
        missing_topology = F.isnull("bad_topology") & F.isnull("topology_fault")
        missing_forcefield = F.isnull("has_forcefield") & F.isnull("forcefield_fault")
        status = (
            F.when(F.isnull("n_convertible"), "no_manifest")
            .when(missing_topology | missing_forcefield, "missing_input")
            .when(F.isnotnull("structure_fault"), "unreadable_structure")
            .when(F.isnotnull("topology_fault"), "unreadable_topology")
            .when(F.isnotnull("forcefield_fault"), "unreadable_forcefield")
            .when(F.col("n_bad") > 0, "bad_structure")
            .when(F.col("bad_topology"), "bad_topology")
            .when(F.col("core_mismatch"), "core_mismatch")
            .when(F.col("missing_template"), "missing_template")
            .when(F.col("n_convertible") == 0, "no_atoms")
            .otherwise(CONVERTED)
        )
        read_error = F.coalesce(*(f"{role}_fault" for role in INPUT_ROLES))
        structures = (
            summarize_files(self._structure_ids, self._records, "structure_id")
            .join(screening_results, "structure_id", "left")
            .transform(lookup_join, forcefields, ["forcefield_id"], "left")
            .transform(_with_read_errors, self._faults)
            .withColumn("status", status)
            .withColumn(
                "detail", F.when(F.col("status").startswith("unreadable"), read_error)
            )
        )
        if self._outputs is not None:
            structures = _reject_name_collisions(structures, self._outputs)
        atoms_out = F.when(
            F.col("status") == CONVERTED, F.col("n_convertible")
        ).otherwise(0)
        return materialize(
            structures.select(
                "structure_id",
                "topology_id",
                "forcefield_id",
                "status",
                "detail",
                F.col("n_records").alias("atoms_in"),
                atoms_out.alias("atoms_out"),
            )
        )

    def converted(self) -> DataFrame:
        """Return the status rows of the converted structures."""
        return self.statuses.filter(F.col("status") == CONVERTED)

    def refused(self) -> DataFrame:
        """Return the rejected structures with their `reason` and `detail`."""
        rejected = self.statuses.filter(F.col("status") != CONVERTED)
        reason = F.col("status").alias("reason")
        return rejected.select("structure_id", "topology_id", reason, "detail")

    def undelivered(self) -> DataFrame:
        """Return the manifest rows whose structure is missing from the input."""
        missing = self.manifest.join(self.statuses, "structure_id", "left_anti")
        return missing.select(
            "structure_id", "pdb_file", F.lit("missing_input").alias("reason")
        )

    def pqr_table(self) -> DataFrame:
        """Return one row per converted atom, with charge, radius and chain."""
        charged = assign_charges(
            pdb.atoms(self._records),
            self._residues,
            self.converted(),
            self._parameters.charges,
            itp.atoms(self._parameters.topology_records),
            self.particle,
        )
        forcefield_entries = forcefield.entries(self._parameters.forcefield_records)
        return assign_radii(charged, forcefield_entries, self.particle).select(
            *get_column_names("pqr_atoms")
        )

    def report(self) -> DataFrame:
        """Return the statuses with counts of converted atoms missing a charge or a radius."""
        statuses = self.statuses.select(
            "structure_id", "status", "atoms_in", "atoms_out"
        )
        return statuses.join(
            count_missing_parameters(self.pqr_table()), "structure_id", "left"
        ).fillna(0)

    def quarantine(self) -> dict[str, DataFrame]:
        """Return malformed lines, rejected structures and dropped residues, each with a `reason`."""
        rejects = [
            pdb.rejects(self._records),
            itp.rejects(self._parameters.topology_records),
            forcefield.rejects(self._parameters.forcefield_records),
        ]
        residues = self._residues.withColumn(
            "reason", residue_drop_reason(self.particle)
        )
        return {
            "rejects": union_all(rejects),
            "refused_structures": self.refused(),
            "dropped_residues": residues.filter(F.isnotnull("reason")).drop(
                "fingerprint"
            ),
        }


def count_missing_parameters(pqr_table: DataFrame) -> DataFrame:
    """Count the atoms with a null charge (`no_charge`) or radius (`no_radius`) per structure."""
    null_counts = (
        F.count_if(F.isnull(name)).alias(f"no_{name}") for name in ("charge", "radius")
    )
    return pqr_table.groupBy("structure_id").agg(*null_counts)


def _with_read_errors(
    structures: DataFrame, faults: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `<role>_fault` column per input role, holding the file's read error or null."""
    for role in INPUT_ROLES:
        join_key = f"{role}_id"
        error_col = f"{role}_fault"
        if role not in faults:
            structures = structures.withColumn(error_col, F.lit(None).cast("string"))
        else:
            structures = lookup_join(
                structures, faults[role].toDF(join_key, error_col), [join_key], "left"
            )
    return structures


def _reject_name_collisions(structures: DataFrame, outputs: DataFrame) -> DataFrame:
    structures = materialize(structures.join(outputs, "structure_id", "left"))
    is_converted = F.col("status") == CONVERTED
    owner = F.max("structure_id").alias("owner")
    owners = (
        structures.filter(is_converted & F.isnull("obstacle"))
        .groupBy("output")
        .agg(owner)
    )
    has_collision = is_converted & ~F.col("structure_id").eqNullSafe(F.col("owner"))
    collision_reason = F.coalesce("obstacle", F.lit("shared_output"))
    return lookup_join(structures, owners, ["output"], "left").withColumns(
        {
            "status": F.when(has_collision, "name_clash").otherwise(F.col("status")),
            "detail": F.when(has_collision, collision_reason).otherwise(
                F.col("detail")
            ),
        }
    )
