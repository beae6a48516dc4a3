"""Predict an atom's properties from its bonded environment.

The depth-0 environment is the atom's own label, and each further depth adds the environments of its
neighbours. A model stores the mean or mode for every environment with enough training examples.
Prediction uses the atom's deepest environment found in the model; depth -1 is the global fallback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import finite_or_null, deterministic_sum
from pqrmill.operators.networks import NODE_KEY, bond_links
from pqrmill.scaling.copies import deduplicate_topology_atoms
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import materialize

MODEL_KEY = ["depth", "environment"]
CHARGE_DEPTH = 1
TYPE_DEPTH = 2
# Minimum number of training examples required to trust an environment of depth 1 or more.
MIN_EXAMPLES = 2


def _add_environment_hashes(
    atoms: DataFrame, edges: DataFrame, label_col: str, depth: int
) -> DataFrame:
    """Add `environments`, the hashes for depths -1 to `depth`. Row-preserving."""
    edges = materialize(edges).toDF(*NODE_KEY, "neighbour")
    label_hash = F.xxhash64(label_col)
    nodes = atoms.groupBy(*NODE_KEY).agg(
        F.min_by(label_hash, "atom_pos").alias("around_0")
    )
    for hop in range(1, depth + 1):
        prev_col = f"around_{hop - 1}"
        hash_col = f"around_{hop}"
        neighbours = nodes.select(*NODE_KEY, prev_col).toDF(
            "topology_id", "neighbour", "code"
        )
        # Summing the hashes is order-independent and works for any number of neighbours.
        sums = (
            lookup_join(edges, neighbours, ["topology_id", "neighbour"])
            .groupBy(*NODE_KEY)
            .agg(F.sum(F.col("code").cast("decimal(20, 0)")).alias(hash_col))
        )
        nodes = nodes.join(sums, NODE_KEY, "left").withColumn(
            hash_col, F.xxhash64(prev_col, hash_col)
        )
    hop_hashes = (
        F.xxhash64(label_hash, f"around_{hop}") for hop in range(1, depth + 1)
    )
    environments = F.array(F.lit(0), label_hash, *hop_hashes).alias("environments")
    return lookup_join(atoms, nodes, NODE_KEY).select(*atoms.columns, environments)


def _explode_environments(described: DataFrame) -> DataFrame:
    exploded = described.select(
        "*", F.posexplode("environments").alias("index", "environment")
    )
    return exploded.withColumn("depth", F.col("index") - 1)


def _has_enough_examples() -> Column:
    return (F.col("depth") <= 0) | (F.col("n_examples") >= MIN_EXAMPLES)


def _predict(described: DataFrame, model: DataFrame, depth: int) -> DataFrame:
    fallback = model.filter(F.col("depth") == -1).agg(F.max("value")).scalar()
    predictions = described.withColumn("predicted", fallback)
    for hop in range(depth + 1):
        lookup_df = model.filter(F.col("depth") == hop).select("environment", "value")
        predictions = (
            predictions.withColumn("environment", F.col("environments")[hop + 1])
            .transform(lookup_join, lookup_df, ["environment"], "left")
            .withColumn("predicted", F.coalesce("value", "predicted"))
            .drop("environment", "value")
        )
    return predictions


def extract_type_features(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per atom with its `charge` (null if not finite) and atom-type environments."""
    atoms = deduplicate_topology_atoms(
        topology_atoms, "atomnr", "atomtype", finite_or_null("charge").alias("charge")
    )
    return _add_environment_hashes(
        atoms, bond_links(topology_atoms, terms), "atomtype", CHARGE_DEPTH
    )


def fit_charge_model(described: DataFrame) -> DataFrame:
    """Compute the mean charge for each environment."""
    mean_charge = deterministic_sum(F.col("charge")) / F.count("*")
    return (
        _explode_environments(described.filter(F.isnotnull("charge")))
        .groupBy(*MODEL_KEY)
        .agg(mean_charge.alias("value"), F.count("*").alias("n_examples"))
        .filter(_has_enough_examples())
    )


def predict_charges(
    described: DataFrame, model: DataFrame, depth: int = CHARGE_DEPTH
) -> DataFrame:
    """Add `predicted`, which at depth 0 is the mean charge of the atom's type. Row-preserving."""
    predicted = F.coalesce(finite_or_null("predicted"), F.lit(0.0))
    return _predict(described, model, depth).withColumn("predicted", predicted)


def extract_element_features(topology_atoms: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per atom with its `atomtype` and element environments."""
    atoms = deduplicate_topology_atoms(topology_atoms, "atomnr", "atomtype", "element")
    return _add_environment_hashes(
        atoms, bond_links(topology_atoms, terms), "element", TYPE_DEPTH
    )


def fit_type_model(described: DataFrame) -> DataFrame:
    """Compute the most frequent atom type for each environment."""
    most_frequent_type = F.min_by("atomtype", F.struct(-F.col("count"), "atomtype"))
    return (
        _explode_environments(described)
        .groupBy(*MODEL_KEY, "atomtype")
        .count()
        .groupBy(*MODEL_KEY)
        .agg(most_frequent_type.alias("value"), F.sum("count").alias("n_examples"))
        .filter(_has_enough_examples())
    )


def predict_types(described: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted`, which is null only if the model is empty. Row-preserving."""
    return _predict(described, model, TYPE_DEPTH)
