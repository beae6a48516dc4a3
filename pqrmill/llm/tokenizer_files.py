"""Resolve the default location of tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path to `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    if not os.environ.get(TOKENIZER_DIR_ENV_VAR):
        raise FileNotFoundError(
            f"give the path of {name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)
