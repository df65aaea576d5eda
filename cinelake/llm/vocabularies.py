"""Locate the vocabulary files of public tokenizers and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR env var."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
