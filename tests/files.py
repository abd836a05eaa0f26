"""Helpers for inspecting a job's output files."""

from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(folder, pattern="*.parquet"):
    """Recursively list matching non-hidden files under a `Location` or path, sorted by path."""
    root = Path(getattr(folder, "path", folder))
    return sorted(
        path for path in root.rglob(pattern) if path.is_file() and path.name[0] != "."
    )


def get_compression_codecs(files):
    """Return the set of compression codecs used by the given Parquet files."""
    return {pq.read_metadata(file).row_group(0).column(0).compression for file in files}


def get_file_fingerprints(folder):
    """Map each Parquet file under `folder` to its (inode, mtime), for detecting rewrites."""
    return {
        file: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in list_data_files(folder)
    }
