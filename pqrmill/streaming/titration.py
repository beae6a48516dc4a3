"""Streaming job that computes titration curves from archived atoms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.models.titration import get_titration_conditions
from pqrmill.operators.ligands import LIGAND_KEY
from pqrmill.particle import DROPPED, PROTONATED, UNPROTONATED, Particle
from pqrmill.scaling.copies import bit_mask, bitmap_word_index
from pqrmill.sinks.commits import CommitLog
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize
from pqrmill.streaming.runner import process_available_batches, open_commit_log
from pqrmill.streaming.state import StateTable, build_key_filter

POINT_KEY = ["topology_id", "ph"]
STATES = (PROTONATED, UNPROTONATED, DROPPED)


def _track_state_count_deltas(
    log: CommitLog, atoms: DataFrame, particle: Particle
) -> DataFrame:
    """Record received ligand atoms and return each structure's count delta per ligand state."""
    word_key = [*LIGAND_KEY, "word"]

    def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*word_key).agg(F.bit_or("bits").alias("bits"))

    bitmap_table = StateTable(log, "arrivals", "structure_id", merge_bitmaps)
    atom_bits = atoms.withColumns(
        {"word": bitmap_word_index("atom_pos"), "bits": bit_mask("atom_pos")}
    )
    new_bitmaps = bitmap_table.add(merge_bitmaps(atom_bits)).withColumn(
        "is_new", F.lit(True)
    )
    previous_bits = F.when(F.isnull("is_new"), F.col("bits"))
    ligands = (
        bitmap_table.with_earlier(new_bitmaps)
        .groupBy(*word_key)
        .agg(F.bit_or("bits").alias("now"), F.bit_or(previous_bits).alias("before"))
        .groupBy(*LIGAND_KEY)
        .agg(
            *(F.sum(F.bit_count(column)).alias(column) for column in ("now", "before"))
        )
    )
    new_state = particle.state(F.col("now"))
    old_state = F.when(F.isnotnull("before"), particle.state(F.col("before")))
    return ligands.groupBy("structure_id").agg(
        *(
            (F.count_if(new_state == s) - F.count_if(old_state == s)).alias(f"n_{s}")
            for s in STATES
        )
    )


def stream_titration_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the fraction of protonated ligands per topology and pH.

    Maintains `points` in `titration_curve/`. When a ligand gains atoms, the count for its old state
    is decremented and the count for its new state is incremented.
    """
    corpus = Corpus(spark, data_dir)
    log = open_commit_log(spark, output_dir, "titration_curve")
    particle = corpus.particle
    conditions = get_titration_conditions(corpus["job_manifest"])
    count_sums = [F.sum(f"n_{state}").alias(f"n_{state}") for state in STATES]
    protonated_share = F.try_divide(
        "n_protonated", F.col("n_protonated") + F.col("n_unprotonated")
    )

    def sum_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy(*POINT_KEY).agg(*count_sums)

    count_table = StateTable(log, "changes", "topology_id", sum_deltas)

    def write_batch(batch_df: DataFrame) -> None:
        deltas = materialize(_track_state_count_deltas(log, batch_df, particle))
        enriched_deltas = deltas.join(
            build_key_filter(deltas, "structure_id")(conditions), "structure_id"
        )
        points = sum_deltas(
            count_table.with_earlier(count_table.add(sum_deltas(enriched_deltas)))
        )
        log.write("points", points.withColumn("protonated_share", protonated_share))

    process_available_batches(
        corpus.stream("structure_atoms", files_per_batch).filter(particle.is_ligand()),
        log,
        write_batch,
    )
    return log.upserted("points", POINT_KEY)
