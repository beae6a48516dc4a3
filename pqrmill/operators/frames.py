"""Trajectory analysis of ligands and ions across the frames of a simulation run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import finite_or_null
from pqrmill.functions.vectors import AXES, has_finite_position
from pqrmill.operators.ligands import intact_ligands, state_counts
from pqrmill.particle import AMINE_SILICA, PROTONATED, Particle
from pqrmill.scaling.copies import count_atoms, deduplicate_atoms
from pqrmill.scaling.groups import lookup_join, with_group_size
from pqrmill.scaling.ordered import accumulate_by_order
from pqrmill.scaling.spatial import close_pairs
from pqrmill.storage import materialize

FRAME_KEY = ["run_id", "frame_no"]


def _saved_frames(manifest: DataFrame, atoms: DataFrame) -> DataFrame:
    manifest_frames = manifest.select("structure_id", *FRAME_KEY).dropna()
    return manifest_frames.join(atoms.select("structure_id").distinct(), "structure_id")


def run_frames(manifest: DataFrame, atoms: DataFrame) -> DataFrame:
    """Return the latest (highest) `structure_id` for each frame of each run."""
    saved_frames = _saved_frames(manifest, atoms)
    return saved_frames.groupBy(*FRAME_KEY).agg(
        F.max("structure_id").alias("structure_id")
    )


def protonation_transitions(
    atoms: DataFrame, frames: DataFrame, particle: Particle = AMINE_SILICA
) -> DataFrame:
    """Count observations, protonated frames, transitions and longest streak per run and ligand."""
    ligand_key = ["run_id", "residue_number"]
    is_protonated = F.col("state") == PROTONATED
    observations = accumulate_by_order(
        lookup_join(intact_ligands(atoms, particle), frames, ["structure_id"]),
        ligand_key,
        ["frame_no"],
        {"n_on": is_protonated.cast("long"), "n_off": (~is_protonated).cast("long")},
    )
    # Gaps and islands: the running count of the other state is constant within a streak.
    streak_id = (
        F.when(is_protonated, F.col("n_off")).otherwise(F.col("n_on")).alias("stay")
    )
    streaks = observations.groupBy(*ligand_key, "state", streak_id).count()
    return streaks.groupBy(*ligand_key).agg(
        F.sum("count").alias("n_observed"),
        F.sum(F.when(is_protonated, F.col("count")).otherwise(0)).alias("n_protonated"),
        (F.count("*") - 1).alias("n_switches"),
        F.max("count").alias("longest_stay"),
    )


def ion_residence(
    atoms: DataFrame,
    frames: DataFrame,
    particle: Particle = AMINE_SILICA,
    cutoff: float = 4.0,
) -> DataFrame:
    """Return intervals of consecutive frames in which a counter-ion stays near one amine group."""
    valid_atoms = atoms.filter(has_finite_position())
    is_ion = F.col("residue_name") == particle.counter_ion
    is_amine = particle.is_ligand() & (F.col("atom_name") == particle.amine_atom)
    ions, amines = (
        valid_atoms.filter(condition)
        .select("structure_id", "residue_number", *AXES)
        .distinct()
        for condition in (is_ion, is_amine)
    )
    contact_pairs = (
        close_pairs(ions, amines, cutoff)
        .select("structure_id", "residue_number", "site_residue_number")
        .toDF("structure_id", "ion_number", "ligand_number")
        .distinct()
    )
    pair_key = ["run_id", "ion_number", "ligand_number"]
    ranked = accumulate_by_order(
        frames, ["run_id"], ["frame_no"], {"n_frames_seen": F.lit(1)}
    )
    contacts = accumulate_by_order(
        lookup_join(contact_pairs, ranked, ["structure_id"]),
        pair_key,
        ["frame_no"],
        {"n_seen": F.lit(1)},
    )
    # Gaps and islands: the running count of frames without contact is constant within an interval.
    interval_id = (F.col("n_frames_seen") - F.col("n_seen")).alias("spell")
    intervals = contacts.groupBy(*pair_key, interval_id).agg(
        F.min("frame_no").alias("first_frame"),
        F.max("frame_no").alias("last_frame"),
        F.count("*").alias("n_frames"),
    )
    return intervals.drop("spell")


def sample_frames_stratified(
    atoms: DataFrame,
    frames: DataFrame,
    particle: Particle = AMINE_SILICA,
    stride: int = 10,
) -> DataFrame:
    """Sample and weight every `stride`-th frame, stratified by run and protonated ligand count."""
    protonated_counts = (
        intact_ligands(atoms, particle)
        .groupBy("structure_id")
        .agg(*state_counts(PROTONATED))
    )
    stratum_key = ["run_id", "n_protonated"]
    stratified = frames.join(protonated_counts, "structure_id", "left").fillna(0)
    ranked = accumulate_by_order(
        stratified, stratum_key, ["frame_no"], {"rank": F.lit(1)}
    )
    weight = F.col("size") / F.ceil(F.col("size") / stride)
    return (
        with_group_size(ranked, stratum_key, "size")
        .filter((F.col("rank") - 1) % stride == 0)
        .select("structure_id", *FRAME_KEY, "n_protonated", weight.alias("weight"))
    )


def compare_resaved_frames(atoms: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the positions at which each superseded copy of a frame differs from the latest copy."""
    latest_frames = run_frames(manifest, atoms).withColumnRenamed(
        "structure_id", "kept_id"
    )
    pairs = materialize(
        lookup_join(_saved_frames(manifest, atoms), latest_frames, FRAME_KEY).filter(
            F.col("structure_id") != F.col("kept_id")
        )
    )
    compared_ids = pairs.select(
        F.explode(F.array("structure_id", "kept_id")).alias("structure_id")
    )
    label_cols = ("atom_name", "residue_name", "residue_number")
    content = F.struct(
        *label_cols, *(finite_or_null(axis).alias(axis) for axis in AXES)
    ).alias("content")
    compared_atoms = materialize(
        deduplicate_atoms(
            lookup_join(atoms, compared_ids.distinct(), ["structure_id"]), content
        )
    )
    # Adding both atom counts double-counts shared positions: subtract 2 if they match, otherwise 1.
    overcount = F.sum(F.when(F.col("content") == F.col("kept_content"), 2).otherwise(1))
    overcounts = (
        lookup_join(compared_atoms, pairs, ["structure_id"])
        .transform(
            lookup_join,
            compared_atoms.toDF("kept_id", "atom_pos", "kept_content"),
            ["kept_id", "atom_pos"],
        )
        .groupBy("structure_id")
        .agg(overcount.alias("overcount"))
    )
    atom_counts = count_atoms(compared_atoms, ["structure_id"]).select(
        "structure_id", "n_atoms"
    )
    n_differing = F.col("n_atoms") + F.col("n_kept") - F.zeroifnull("overcount")
    return (
        lookup_join(pairs, atom_counts.toDF("kept_id", "n_kept"), ["kept_id"])
        .join(atom_counts, "structure_id")
        .join(overcounts, "structure_id", "left")
        .select(
            "structure_id",
            *FRAME_KEY,
            "kept_id",
            n_differing.alias("n_differing"),
            (n_differing == 0).alias("identical"),
        )
    )
