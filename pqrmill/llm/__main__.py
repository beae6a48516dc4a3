"""Command-line entry point: `python -m pqrmill.llm <query> <data_dir> [options]`."""

from pqrmill import cli
from pqrmill.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(queries))
