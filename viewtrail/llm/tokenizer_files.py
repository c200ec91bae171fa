"""Helpers for locating and reading tokenizer definition files."""

import os
from pathlib import Path


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def read_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON definition. It is read on the driver and broadcast from there."""
    return Path(path).read_text(encoding="utf-8")
