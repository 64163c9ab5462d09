"""Executor-side access to Hadoop paths through Arrow file systems."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, path = ("file", "", uri) if uri.startswith("/") else uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )
