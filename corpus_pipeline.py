"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the previous stage's output. All but the last preserve the input schema.

No stage truncates text. Null and empty texts pass through all stages and produce no tokens.
Documents are ordered by `doc_id`, nulls last. Different texts that share an id are treated as
separate documents and ordered by hash. Duplicate rows are retained until near deduplication keeps
one of them. Other columns pass through unchanged, except that the last stage overwrites any that
collide with its output columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.llm.decontamination import find_contamination
from pqrmill.llm.documents import packed, unpack_with_results
from pqrmill.llm.line_dedup import remove_repeated_lines
from pqrmill.llm.merge_dropout import encode
from pqrmill.llm.near_dedup import drop_near_duplicates
from pqrmill.llm.piece_model import PieceModel
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.llm.tables import read_table, read_training_labels
from pqrmill.llm.toxicity import fit_toxicity, score_toxicity


def _pack_for_stage(docs: DataFrame) -> DataFrame:
    """Select the id, text and a `row` struct that protects input columns from name collisions."""
    return packed(docs).select("row.doc_id", "row.text", "row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the `labels` table and drop documents predicted to be toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return unpack_with_results(
        score_toxicity(_pack_for_stage(docs), model).filter(F.col("predicted") == 0)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, dropping documents left with none.

    Documents that had no lines to begin with are kept. `n_chars` is updated for modified texts.
    """
    n_removed = F.size("removed_lines")
    cleaned = remove_repeated_lines(_pack_for_stage(docs))
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(n_removed > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_with_results(
        cleaned.filter((n_removed == 0) | (n_removed < F.col("n_lines"))), **updates
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 80% five-word shingle overlap).

    Both the current texts and the originals in the `documents` table are compared, because line
    deduplication removes exactly the lines that would identify a near duplicate.
    """
    return drop_near_duplicates(docs, originals=read_table(spark, sf_dir, "documents"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches passages in the `benchmark` table."""
    flagged = find_contamination(
        _pack_for_stage(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_with_results(flagged.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `lossless` round-trip flag."""
    return encode(docs, PieceModel.load()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing to Parquet after each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_phase(stage(spark, docs, sf_dir))
    return docs
