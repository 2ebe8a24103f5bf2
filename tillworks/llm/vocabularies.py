"""Locate the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    Operators read the file on the driver and send its contents (a few megabytes) to the executors.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
