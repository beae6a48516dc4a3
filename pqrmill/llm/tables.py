"""Input tables for the text queries: a directory of Parquet tables named `<table>.parquet`.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`,
`toxic`), `benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and `embeddings`
(`vec_id`, `embedding`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.llm.toxicity import is_held_out
from pqrmill.storage import join_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
