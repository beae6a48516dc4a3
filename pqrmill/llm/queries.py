"""Queries that run each operator on its full input table. See `tables` for the directory layout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.llm.decontamination import find_contamination
from pqrmill.llm.divergence import audit_sources
from pqrmill.llm.licence_catalogue import load_builtin_catalogue
from pqrmill.llm.licence_scan import find_licences
from pqrmill.llm.line_dedup import remove_repeated_lines
from pqrmill.llm.merge_dropout import encode
from pqrmill.llm.merkle import MerkleManifest, proof_digest
from pqrmill.llm.minhash import SimilarityConfig
from pqrmill.llm.near_dedup import find_near_duplicates
from pqrmill.llm.passage_dedup import remove_repeated_passages
from pqrmill.llm.piece_model import PieceModel
from pqrmill.llm.secret_scan import BASE_RULES, find_secrets
from pqrmill.llm.tables import read_table, read_training_labels
from pqrmill.llm.text_encoder import TextEncoder
from pqrmill.llm.token_store import TokenStore
from pqrmill.llm.top_k import may_be_saturated, quantise, find_top_k
from pqrmill.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from pqrmill.llm.warc_archive import WarcArchive
from pqrmill.llm.warc_format import build_response_records, sha1_base32

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`; count and hash the `BASE_RULES` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages, keeping the first; report removed and kept bytes per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document at the full-text, paragraph and line level."""
    return find_licences(
        read_table(spark, data_dir, "documents"), load_builtin_catalogue(spark)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and return the cleaned texts."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = WarcArchive(spark, output_dir)
    archive.store(build_response_records(read_table(spark, data_dir, "pages")))
    return archive.restore().select(
        F.col("record_no").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.col("stored_as").alias("record_type"),
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 13-gram that also occurs in a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def dropout_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize every document with 10% BPE dropout, and check that it round-trips."""
    tokens = encode(
        read_table(spark, data_dir, "documents"), PieceModel.load(model_file)
    )
    return tokens.select("doc_id", "n_tokens", "token_ids", "lossless")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = quantise(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    queries = vectors.filter(F.col("id") % 100 == 0)
    neighbours = find_top_k(queries, vectors).withColumnRenamed("id", "vec_id")
    return neighbours.withColumn("saturated", may_be_saturated(F.col("score")))


def manifest_report(manifest: MerkleManifest, docs: DataFrame) -> DataFrame:
    """Return each manifest document's digests and whether it is present and unchanged in `docs`."""
    return manifest.verify(docs).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def build_manifest(docs: DataFrame, folder: str | None = None) -> MerkleManifest:
    """Build the manifest of a `documents` table, with one binary Merkle tree per language."""
    return MerkleManifest.build(
        docs, MANIFEST_FIELDS, partition_column="lang", folder=folder
    )


def document_proofs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest to a new directory, and return each document's inclusion proof."""
    return build_manifest(read_table(spark, data_dir, "documents"), output_dir).proofs()


def verified_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify the documents against a manifest previously written by `document_proofs`."""
    docs = read_table(spark, data_dir, "documents")
    return manifest_report(MerkleManifest(spark, manifest_dir), docs)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents' token ids to binary files, then read them back and summarize them."""
    store = TokenStore(spark, output_dir)
    store.write(
        read_table(spark, data_dir, "documents"), TextEncoder(tokenizer_file), end_id
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return store.read_bytes().select("doc_id", "start", "n_tokens", checksum)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank its overrepresented terms and same-language sources by divergence."""
    return audit_sources(read_table(spark, data_dir, "documents"))
