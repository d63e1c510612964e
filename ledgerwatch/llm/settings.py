"""Table loading and configuration shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm.mixing import MixConfig
from ledgerwatch.llm.piece_model import SentencePieceModel
from ledgerwatch.sources import files

log = logging.getLogger(__name__)

PSEUDONYM_KEY_CONF = "spark.ledgerwatch.pseudonym.secret"

EXAMPLE_KEY = "an example key that protects nothing"
"""Fallback key that keeps trial runs reproducible. Insecure: anyone can reverse its pseudonyms."""

DEFAULT_MIX_CONFIG = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)

_SMALL_SPLIT_BYTES = 1 << 20
_LARGE_SPLIT_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is small and has too few files to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(files.escape(path))
    cores = spark.sparkContext.defaultParallelism
    file_count = len(df.inputFiles())
    if file_count >= cores:
        return df
    file_system, hadoop_path = files.resolve(spark, path)
    size_bytes = file_system.getContentSummary(hadoop_path).getLength()
    num_partitions = min(cores, size_bytes // _SMALL_SPLIT_BYTES)
    should_repartition = (
        num_partitions > file_count and size_bytes <= cores * _LARGE_SPLIT_BYTES
    )
    return df.repartition(num_partitions, df.columns[0]) if should_repartition else df


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the secret key from the session config, or warn and fall back to `EXAMPLE_KEY`."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return EXAMPLE_KEY


def load_tokenizer_model(model_dir: str | None = None) -> SentencePieceModel:
    """Load the 32k-vocabulary SentencePiece model from `model_dir` (default: $TOKENIZER_DIR)."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError("Name the folder of the tokenizer, or set TOKENIZER_DIR")
    return SentencePieceModel.read(os.path.join(model_dir, "piece_bpe_32k.model"))
