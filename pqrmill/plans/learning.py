"""Jobs that fit a model to the archive, save it, evaluate it on held-out data and apply it.

If `model_dir` is the output directory of an earlier run, the job uses that model and skips training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.models import conformers, environments, is_held_out, protonation, titration
from pqrmill.operators.ligands import LIGAND_KEY, intact_ligands, ligand_states
from pqrmill.particle import DROPPED, PROTONATED
from pqrmill.sinks.tables import VersionedParquetSink
from pqrmill.sources.corpus import Corpus
from pqrmill.storage import materialize


def _split_holdout(features: DataFrame, split_key: str) -> tuple[DataFrame, DataFrame]:
    """Return the full dataset with a `held_out` flag, and its training subset."""
    dataset = materialize(features.withColumn("held_out", is_held_out(split_key)))
    return dataset, dataset.filter(~F.col("held_out"))


def _load_or_save_model(
    sink: VersionedParquetSink,
    name: str,
    fitted_model: DataFrame,
    model_dir: str | None,
) -> DataFrame:
    """Load the model from `model_dir` if given; otherwise save and return `fitted_model`."""
    return (
        Corpus(sink.spark, model_dir)[name]
        if model_dir
        else sink.write(name, fitted_model)
    )


def _evaluate_holdout(predictions: DataFrame, **metrics: Column) -> DataFrame:
    return predictions.filter("held_out").agg(
        F.count("*").alias("n_held_out"),
        *(F.avg(value.cast("double")).alias(name) for name, value in metrics.items()),
    )


def charge_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn charges from atom types and bonded neighbours, for imputation and outlier detection.

    Writes `charge_model`, `charge_predictions` and `charge_model_score`: the held-out mean absolute
    error of the model and of a baseline that uses only the atom's own type.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    features = environments.extract_type_features(
        corpus["topology_atoms"], corpus["bonded_terms"]
    )
    atoms, training_set = _split_holdout(features, "topology_id")
    model = _load_or_save_model(
        sink, "charge_model", environments.fit_charge_model(training_set), model_dir
    )
    predictions = sink.write(
        "charge_predictions",
        environments.predict_charges(atoms, model, depth=0)
        .withColumnRenamed("predicted", "baseline")
        .transform(environments.predict_charges, model)
        .select(
            "topology_id", "atom_pos", "held_out", "charge", "predicted", "baseline"
        ),
    )
    charge = F.col("charge")
    score = _evaluate_holdout(
        predictions.filter(charge.isNotNull()),
        model_error=F.abs(F.col("predicted") - charge),
        baseline_error=F.abs(F.col("baseline") - charge),
    )
    sink.write("charge_model_score", score)
    return predictions.drop("baseline")


def atom_type_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn atom types from elements and bonds alone, to label new topologies and detect errors.

    Writes `atom_type_model`, `atom_type_predictions` and `atom_type_model_score`.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    features = environments.extract_element_features(
        corpus["topology_atoms"], corpus["bonded_terms"]
    )
    atoms, training_set = _split_holdout(features, "topology_id")
    model = _load_or_save_model(
        sink, "atom_type_model", environments.fit_type_model(training_set), model_dir
    )
    columns = ("topology_id", "atom_pos", "held_out", "atomtype", "predicted")
    predictions = sink.write(
        "atom_type_predictions",
        environments.predict_types(atoms, model).select(*columns),
    )
    is_correct = F.col("predicted").eqNullSafe(F.col("atomtype"))
    sink.write(
        "atom_type_model_score", _evaluate_holdout(predictions, accuracy=is_correct)
    )
    return predictions


def protonation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn protonation states from heavy-atom geometry, for ligands with missing hydrogens.

    Writes `protonation_model`, `protonation_predictions` and `protonation_model_score`.
    """
    corpus = Corpus(spark, data_dir)
    sink = VersionedParquetSink(spark, output_dir)
    atoms = corpus["structure_atoms"]
    features = protonation.describe_ligands(atoms, corpus.particle)
    labelled = features.join(ligand_states(atoms, corpus.particle), LIGAND_KEY)
    ligands, training_set = _split_holdout(labelled, "structure_id")
    model = _load_or_save_model(
        sink, "protonation_model", protonation.fit(training_set), model_dir
    )
    predictions = sink.write(
        "protonation_predictions",
        protonation.predict(ligands, model).select(
            *LIGAND_KEY, "state", "held_out", "probability"
        ),
    )
    state = F.col("state")
    is_correct = (F.col("probability") >= 0.5) == (state == PROTONATED)
    score = _evaluate_holdout(predictions.filter(state != DROPPED), accuracy=is_correct)
    sink.write("protonation_model_score", score)
    return predictions


def ligand_conformer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all ligands into nine conformers by their two outer torsion angles.

    The centre and size of each cluster are written to `conformer_centres`.
    """
    corpus = Corpus(spark, data_dir)
    ligands = materialize(
        conformers.extract_ligand_features(corpus["structure_atoms"], corpus.particle)
    )
    centres = conformers.fit_centres(ligands)
    clustered = ligands.withColumn("cluster", conformers.nearest_centre(centres))
    summary = conformers.summarise_groups(clustered, "cluster")
    VersionedParquetSink(spark, output_dir).write("conformer_centres", summary)
    return clustered.select(*LIGAND_KEY, "cluster")


def titration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a titration curve per topology and find the pH at which half its ligands are protonated."""
    corpus = Corpus(spark, data_dir)
    ligands = intact_ligands(corpus["structure_atoms"], corpus.particle)
    return titration.fit_curves(
        titration.titration_points(ligands, corpus["job_manifest"])
    )
