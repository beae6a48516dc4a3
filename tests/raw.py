"""Helpers for building synthetic raw test files, both valid and deliberately corrupted."""

import bz2
from pathlib import Path

import pyarrow as pa


def pack(content: str | bytes, codec: str) -> bytes:
    content = content.encode() if isinstance(content, str) else content
    return (
        bz2.compress(content)
        if codec == "bz2"
        else pa.compress(content, codec, asbytes=True)
    )


def truncated(text: str, codec: str = "gzip") -> bytes:
    """Return `text` as one complete compressed member followed by half of a second."""
    member = pack(text, codec)
    return member + member[: len(member) // 2]


def corrupt(text: str) -> bytes:
    """Return gzip-compressed `text` with an invalid checksum in the trailer."""
    member = pack(text, "gzip")
    return member[:-8] + bytes([member[-8] ^ 1]) + member[-7:]


def write_files(folder: Path, contents: dict[str, str | bytes]) -> Path:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def snapshot_folder(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under `folder`, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
