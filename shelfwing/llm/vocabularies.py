"""Vocabulary files in the JSON format of the ``tokenizers`` library."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file as text. Relative paths are resolved against ``TOKENIZER_DIR``, if it is set.

    The contents are serialised with the job, so executors do not need a copy of the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
