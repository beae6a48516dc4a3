"""Titration curves: a ridge-penalised logistic regression of protonation on pH per topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.functions.numbers import is_finite, zero_below
from pqrmill.operators.ligands import state_counts
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import materialize

NEUTRAL_PH = 7
# The midpoint is only meaningful for curves with a slope below this threshold.
MAX_SLOPE = -0.05
EPSILON = 1e-6


def get_titration_conditions(manifest: DataFrame) -> DataFrame:
    """Return the structures with a non-null topology and a finite pH."""
    valid_df = manifest.filter(F.isnotnull("topology_id") & is_finite("ph"))
    return valid_df.select("structure_id", "topology_id", "ph")


def titration_points(ligands: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the intact ligands that are protonated and unprotonated, per topology and pH."""
    with_conditions = lookup_join(
        ligands, get_titration_conditions(manifest), ["structure_id"]
    )
    return with_conditions.groupBy("topology_id", "ph").agg(*state_counts())


def _run_newton_step(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Run one Newton iteration with backtracking for each fit.

    Accept the pending step and compute the next one unless the loss increases; otherwise halve it.
    """
    a = F.col("a") + F.col("step_a")
    b = F.col("b") + F.col("step_b")
    x = F.col("ph") - NEUTRAL_PH
    n_pos = F.col("n_protonated")
    n_neg = F.col("n_unprotonated")
    logit = F.col("logit")
    p = 1 / (1 + F.exp(-logit))
    q = 1 / (1 + F.exp(logit))
    log_loss = (n_pos + n_neg) * F.log1p(F.exp(-F.abs(logit))) + F.greatest(
        n_neg * logit, -n_pos * logit
    )
    residual = n_neg * p - n_pos * q
    curvature = (n_pos + n_neg) * p * q
    candidates = (
        lookup_join(points, fits, ["topology_id"])
        .withColumn("logit", a + b * x)
        .groupBy(*fits.columns)
        .agg(
            (F.sum(log_loss) + (a * a + b * b) / 2).alias("new_loss"),
            (F.sum(residual) + a).alias("g_a"),
            (F.sum(residual * x) + b).alias("g_b"),
            (F.sum(curvature) + 1).alias("h_aa"),
            F.sum(curvature * x).alias("h_ab"),
            (F.sum(curvature * x * x) + 1).alias("h_bb"),
        )
    )
    g_a, g_b, h_aa, h_ab, h_bb = map(F.col, ("g_a", "g_b", "h_aa", "h_ab", "h_bb"))
    determinant = F.greatest(h_aa * h_bb - h_ab * h_ab, F.lit(1.0))
    is_accepted = F.col("new_loss") <= F.col("loss") * (1 + 1e-12)
    update_rules = {
        "a": (a, F.col("a")),
        "b": (b, F.col("b")),
        "loss": (F.col("new_loss"), F.col("loss")),
        "step_a": ((h_ab * g_b - h_bb * g_a) / determinant, F.col("step_a") / 2),
        "step_b": ((h_ab * g_a - h_aa * g_b) / determinant, F.col("step_b") / 2),
    }
    updated_cols = (
        F.when(is_accepted, if_accepted).otherwise(if_rejected).alias(name)
        for name, (if_accepted, if_rejected) in update_rules.items()
    )
    return candidates.select("topology_id", *updated_cols)


def fit_curves(
    points: DataFrame, tolerance: float = 1e-6, max_passes: int = 200
) -> DataFrame:
    """Fit logit(fraction protonated) = a + b (pH - 7) per topology and compute its midpoint.

    All topologies are fitted together, with one aggregation per Newton step. The final step is
    below `tolerance`, and the remaining error is roughly the square of that step.
    """
    points = materialize(points)
    counts = points.groupBy("topology_id").agg(
        F.sum(F.col("n_protonated") + F.col("n_unprotonated")).alias("n_ligands"),
        F.count("*").alias("n_ph"),
    )
    initial = {"a": 0.0, "b": 0.0, "loss": float("inf"), "step_a": 0.0, "step_b": 0.0}
    fits = counts.select(
        "topology_id", *(F.lit(value).alias(name) for name, value in initial.items())
    )
    step_norm = F.hypot("step_a", "step_b")
    for _ in range(max_passes):
        fits = materialize(_run_newton_step(points, fits))
        if fits.filter(is_finite(step_norm) & (step_norm > tolerance)).isEmpty():
            break
    else:
        raise RuntimeError(
            f"the titration fits have not settled after {max_passes} passes"
        )
    a, b = (zero_below(F.col(name) + F.col(f"step_{name}"), EPSILON) for name in "ab")
    half_ph = F.when((F.col("n_ph") >= 2) & (b < MAX_SLOPE), NEUTRAL_PH - a / b)
    return counts.join(fits, "topology_id").select(
        *counts.columns, a.alias("a"), b.alias("b"), half_ph.alias("half_ph")
    )
