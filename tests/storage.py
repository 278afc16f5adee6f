"""Helpers for listing and corrupting table data files."""

from collections.abc import Iterable
from pathlib import Path


def list_parquet_files(folders: Iterable[str]) -> set[Path]:
    return {
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def corrupt_files(folders: Iterable[str]) -> None:
    """Deliberately corrupt the data files so that any job that reads one fails."""
    for path in list_parquet_files(folders):
        path.write_bytes(b"made up for the test")
