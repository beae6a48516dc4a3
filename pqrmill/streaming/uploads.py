"""Streaming jobs over structure lines, which may arrive out of order and with duplicates."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrmill.operators.conversion import Parameters, TextConversion
from pqrmill.operators.pqr_text import pqr_pieces
from pqrmill.scaling.copies import bit_mask, prefix_mask, bitmap_word_index
from pqrmill.scaling.groups import lookup_join
from pqrmill.sinks.commits import CommitLog
from pqrmill.sinks.pqr_files import write_pqr_files
from pqrmill.sinks.targets import PQR_FOLDER
from pqrmill.sources import pdb
from pqrmill.sources.corpus import Corpus
from pqrmill.sources.records import select_valid_records, materialize_records
from pqrmill.storage import join_path, materialize
from pqrmill.streaming.runner import process_available_batches, open_commit_log
from pqrmill.streaming.state import StateTable, build_key_filter

LINE_KEY = ["structure_id", "line_no"]


def stream_structure_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming structure lines and append each atom to a typed table exactly once.

    Maintains `atoms` and the quarantine table `rejects` in `structure_ingest/`.
    """
    corpus = Corpus(spark, data_dir)
    commit_log = open_commit_log(spark, output_dir, "structure_ingest")
    lines = corpus.stream("pdb_lines", files_per_batch).filter(pdb.is_atom_line())

    def process_batch(batch: DataFrame) -> None:
        records = materialize_records(batch)
        atoms = select_valid_records(records, *LINE_KEY, *pdb.ATOM_FIELDS, "sent_at")
        commit_log.write_all(atoms=atoms, rejects=pdb.rejects(records))

    process_available_batches(
        pdb.parse_fields(lines.dropDuplicates(LINE_KEY)), commit_log, process_batch
    )
    return commit_log.appended("atoms")


def aggregate_hourly_quality(lines: DataFrame) -> DataFrame:
    """Return exact hourly counts of lines, files, atom lines, bad lines and nonstandard lengths.

    Streaming aggregations do not support exact distinct counts, so a second deduplication keeps
    one row per file and hour, and those rows are counted along with the lines.
    """
    micros = F.unix_micros("sent_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias(
        "hour_start"
    )
    is_atom = pdb.is_atom_line()
    line_flags = pdb.parse_fields(lines.dropDuplicates(LINE_KEY)).select(
        hour,
        F.lit(True).alias("n_lines"),
        is_atom.alias("n_atom_lines"),
        (is_atom & F.isnotnull("reason")).alias("n_bad"),
        pdb.has_nonstandard_length().alias("n_odd_length"),
    )
    distinct_files = lines.select(hour, "structure_id").dropDuplicates()
    file_flags = distinct_files.select("hour_start", F.lit(True).alias("n_files"))
    count_columns = ("n_lines", "n_files", "n_atom_lines", "n_bad", "n_odd_length")
    return (
        line_flags.unionByName(file_flags, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*(F.count_if(name).alias(name) for name in count_columns))
    )


def stream_ingest_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor hourly upload volume and the proportion of invalid atom lines.

    Maintains `hours` in `ingest_quality/`; late lines update the hour in which they were sent.
    """
    corpus = Corpus(spark, data_dir)
    commit_log = open_commit_log(spark, output_dir, "ingest_quality")
    hourly_counts = aggregate_hourly_quality(
        corpus.stream("pdb_lines", files_per_batch)
    )
    process_available_batches(
        hourly_counts,
        commit_log,
        functools.partial(commit_log.write, "hours"),
        mode="update",
    )
    return commit_log.upserted("hours", ["hour_start"])


def _min_max_aggregates() -> list[Column]:
    return [
        F.max("last_line").alias("last_line"),
        F.min("end_line").alias("end_line"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    ]


def _merge_arrival_bitmaps(arrivals: DataFrame) -> DataFrame:
    by_word = arrivals.groupBy("structure_id", "word")
    return by_word.agg(F.bit_or("bits").alias("bits"), *_min_max_aggregates())


def _track_progress(commit_log: CommitLog, lines: DataFrame) -> DataFrame:
    """Record the received lines and return the current state of the affected files.

    Arrivals are stored as bitmaps of line numbers, which are compact and unaffected by duplicates.
    """
    arrivals = lines.select(
        "structure_id",
        bitmap_word_index("line_no").alias("word"),
        bit_mask("line_no").alias("bits"),
        F.col("line_no").alias("last_line"),
        F.when(pdb.is_end_line(), F.col("line_no")).alias("end_line"),
        F.col("sent_at").alias("first_sent"),
        F.col("sent_at").alias("last_sent"),
    )
    state = StateTable(commit_log, "arrivals", "structure_id", _merge_arrival_bitmaps)
    return _compute_file_states(
        _merge_arrival_bitmaps(
            state.with_earlier(state.add(_merge_arrival_bitmaps(arrivals)))
        )
    )


def _compute_file_states(bitmaps: DataFrame) -> DataFrame:
    """Compute each file's line counts and `status` from its arrival bitmaps."""
    end_lines = bitmaps.groupBy("structure_id").agg(F.min("end_line").alias("end"))
    word = F.col("word")
    bits = F.col("bits")
    end_line = F.col("end_line")
    bits_to_end = F.when(word < bitmap_word_index("end"), bits).when(
        word == bitmap_word_index("end"), bits.bitwiseAND(prefix_mask("end"))
    )
    file_stats = (
        lookup_join(bitmaps, end_lines, ["structure_id"])
        .groupBy("structure_id")
        .agg(
            F.sum(F.bit_count(bits)).alias("n_lines"),
            F.sum(F.bit_count(bits_to_end)).alias("n_to_end"),
            *_min_max_aggregates(),
        )
    )
    status = (
        F.when(end_line.isNull(), "open")
        .when(F.col("n_to_end") == end_line, "complete")
        .otherwise("holes")
    )
    return file_stats.select(
        "structure_id",
        "n_lines",
        (F.col("last_line") - F.col("n_lines")).alias("n_missing"),
        "end_line",
        status.alias("status"),
        "first_sent",
        "last_sent",
    )


def _stream_numbered_lines(corpus: Corpus, files_per_batch: int | None) -> DataFrame:
    return corpus.stream("pdb_lines", files_per_batch).filter(F.col("line_no") >= 1)


def stream_file_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track which structure uploads are complete, have missing lines or are still open.

    Maintains `files` in `file_progress/`.
    """
    corpus = Corpus(spark, data_dir)
    commit_log = open_commit_log(spark, output_dir, "file_progress")
    lines = _stream_numbered_lines(corpus, files_per_batch)
    process_available_batches(
        lines,
        commit_log,
        lambda batch: commit_log.write("files", _track_progress(commit_log, batch)),
    )
    return commit_log.upserted("files", ["structure_id"])


def stream_pqr_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Convert each structure file to PQR as soon as all its lines up to END have arrived.

    Writes the PQR files, `results` and the quarantine tables to `pqr_conversion/`. Lines are
    buffered there in a table rather than in per-key state, so a file may be of any size, and are
    evicted once the file has been processed. Topologies and force fields are parsed once per run.
    """
    corpus = Corpus(spark, data_dir)
    commit_log = open_commit_log(spark, output_dir, "pqr_conversion")
    processed = StateTable(commit_log, "judged", "structure_id")
    line_buffer = StateTable(
        commit_log, "lines", "structure_id", merge=processed.unknown
    )

    @functools.cache
    def load_parameters() -> Parameters:
        return Parameters.parse(
            corpus["itp_lines"], corpus["forcefield_lines"], corpus.particle
        )

    def process_batch(batch: DataFrame) -> None:
        new_lines = line_buffer.add(batch)
        complete = _track_progress(commit_log, new_lines).filter(
            F.col("status") == "complete"
        )
        ready = processed.add(
            processed.unknown(materialize(complete.select("structure_id", "end_line")))
        )
        # Never skip the first commit, since it has to create the tables.
        if commit_log.open_commit and ready.isEmpty():
            return
        lines = lookup_join(
            line_buffer.with_earlier(new_lines, ready), ready, ["structure_id"]
        )
        jobs = materialize(
            build_key_filter(ready, "structure_id")(corpus["job_manifest"])
        )
        corpus.tables("itp_lines", "forcefield_lines")
        conversion = TextConversion(
            lines.filter("line_no <= end_line"),
            jobs,
            lambda: load_parameters().narrowed(build_key_filter(jobs, "topology_id")),
            corpus.particle,
            structures=ready,
            faults=corpus.raw.faults_by_role(),
        )
        chunks = pqr_pieces(conversion.pqr_table(), corpus.particle)
        pqr_dir = join_path(commit_log.folder, PQR_FOLDER)
        write_results = write_pqr_files(
            chunks, pqr_dir, inputs=corpus.raw.locations_in_use()
        )
        statuses = conversion.statuses.select("structure_id", "status")
        results = statuses.join(write_results, "structure_id", "left").fillna(0)
        quarantine = conversion.quarantine()
        # Keep only PDB rejects; rejects from the static inputs would be duplicated in every batch.
        quarantine["rejects"] = quarantine["rejects"].filter(F.col("source") == "pdb")
        commit_log.write_all(results=results, **quarantine)

    process_available_batches(
        _stream_numbered_lines(corpus, files_per_batch), commit_log, process_batch
    )
    return commit_log.appended("results").select(
        "structure_id", "status", "n_lines", "sha256"
    )
