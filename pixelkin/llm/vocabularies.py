"""Path resolution for the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)
