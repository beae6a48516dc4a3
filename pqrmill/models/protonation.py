"""Classify ligands as protonated or unprotonated without using their hydrogen atoms.

Protonation lengthens the bond to the nitrogen, extends the chain, and attracts counter-ions and
water. These distances are binned and used as features of a naive Bayes classifier. Fitting only
requires counts, so it takes a single pass, is deterministic, and is robust to outlier atoms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.functions.vectors import AXES, Vector, has_finite_position
from pqrmill.operators.ligands import LIGAND_KEY, pivot_ligand_coordinates, state_counts
from pqrmill.particle import AMINE_SILICA, DROPPED, Particle
from pqrmill.scaling.groups import lookup_join
from pqrmill.scaling.spatial import close_pairs
from pqrmill.storage import materialize

# Bin width for each feature. All features are distances in angstroms.
BIN_WIDTHS = {
    "amine_bond": 0.01,
    "end_to_end": 0.2,
    "nearest_ion": 1.0,
    "nearest_solvent": 1.0,
}
# Longer distances and nulls (no neighbour found) fall into the last bin.
MAX_DISTANCE = 5.0


def describe_ligands(atoms: DataFrame, particle: Particle = AMINE_SILICA) -> DataFrame:
    """Return one row of features for each ligand with a complete backbone."""
    backbones = materialize(
        pivot_ligand_coordinates(atoms, particle.backbone, particle)
    )
    root, _, carbon, amine = (Vector.named(f"p{index}_") for index in range(4))
    is_ion = (F.col("residue_name") == particle.counter_ion).alias("is_ion")
    solvent = atoms.filter(
        ~particle.is_core() & ~particle.is_ligand() & has_finite_position()
    )
    distance = F.col("distance")
    neighbour_features = (
        close_pairs(
            backbones.select(*LIGAND_KEY, *amine.alias()),
            solvent.select("structure_id", is_ion, *AXES).distinct(),
            MAX_DISTANCE,
        )
        .groupBy(*LIGAND_KEY)
        .agg(
            F.min(F.when(F.col("site_is_ion"), distance)).alias("nearest_ion"),
            F.min(F.when(~F.col("site_is_ion"), distance)).alias("nearest_solvent"),
        )
    )
    backbone_features = backbones.select(
        *LIGAND_KEY,
        amine.distance(carbon).alias("amine_bond"),
        amine.distance(root).alias("end_to_end"),
    )
    return backbone_features.join(neighbour_features, LIGAND_KEY, "left")


def _bin(feature: str) -> Column:
    return F.floor(F.least(feature, F.lit(MAX_DISTANCE)) / BIN_WIDTHS[feature])


def fit(features_df: DataFrame) -> DataFrame:
    """Fit the `log_odds` that each feature bin adds to the prior, using `state` as the label.

    Counts are smoothed with one pseudocount, split between the states by the class prior.
    """
    bins = [_bin(name).alias(name) for name in BIN_WIDTHS]
    counts = (
        features_df.filter(F.col("state") != DROPPED)
        .unpivot(
            "state", [F.lit(0).cast("long").alias("prior"), *bins], "feature", "bin"
        )
        .groupBy("feature", "bin")
        .agg(*state_counts())
    )
    n_pos = F.col("n_protonated")
    n_neg = F.col("n_unprotonated")
    # Window partitions stay small: each feature has at most a few hundred bins.
    window = Window.partitionBy("feature")
    base_rate = (F.sum(n_pos).over(window) + 1) / (
        F.sum(n_pos + n_neg).over(window) + 2
    )
    prior = F.log(base_rate / (1 - base_rate))
    log_likelihood_ratio = F.log((n_pos + base_rate) / (n_neg + 1 - base_rate)) - prior
    log_odds = F.when(F.col("feature") == "prior", prior).otherwise(
        log_likelihood_ratio
    )
    return counts.withColumn("log_odds", log_odds)


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `probability` that each ligand is protonated. Row-preserving."""
    prior = model.filter(F.col("feature") == "prior").agg(F.max("log_odds")).scalar()
    scored = features_df.withColumn("score", F.coalesce(prior, F.lit(0.0)))
    for feature in BIN_WIDTHS:
        weights = model.filter(F.col("feature") == feature).select("bin", "log_odds")
        scored = (
            lookup_join(
                scored.withColumn("bin", _bin(feature)), weights, ["bin"], "left"
            )
            .withColumn("score", F.col("score") + F.zeroifnull("log_odds"))
            .drop("bin", "log_odds")
        )
    return scored.withColumn("probability", 1 / (1 + F.exp(-F.col("score")))).drop(
        "score"
    )
