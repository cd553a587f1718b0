"""Resolve paths to tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the submitting machine. Its contents are sent to the executors.
    """
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / filename)
