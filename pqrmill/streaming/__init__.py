"""Structured Streaming jobs.

Each job takes a session, a corpus folder whose tables receive new Parquet files over time, and an
`output_dir`. It processes the files added since its last run with that `output_dir`, at most
`files_per_batch` per micro-batch, and returns its stored table. Late data is always accepted, so
there are no watermarks, and the result does not depend on micro-batch boundaries.
"""
