"""Strict mode: fail on invalid input instead of quarantining it."""

from pyspark.sql import DataFrame

from pqrmill.scaling.groups import union_all


class StrictModeError(Exception):
    """Raised in strict mode when a structure cannot be converted or a file cannot be read."""


def raise_on_findings(*findings: DataFrame) -> None:
    """Raise `StrictModeError` with row counts per `reason` if any DataFrame is non-empty."""
    if not findings:
        return
    reasons = union_all(df.select("reason") for df in findings)
    if counts := sorted(reasons.groupBy("reason").count().collect()):
        raise StrictModeError(", ".join(f"{reason}: {n}" for reason, n in counts))
