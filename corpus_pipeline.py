"""Five-stage pipeline that turns raw documents into shuffled shards of token ids.

Each stage takes the SparkSession, the previous stage's output, and the dataset directory. All but
the last preserve their input columns, regardless of column names. Empty input produces empty
output, and text is never truncated. Only the second stage deduplicates rows; the others process
duplicate rows identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerwatch.llm.credentials import redact_secrets
from ledgerwatch.llm.frames import pack_columns, unpack_columns
from ledgerwatch.llm.jaccard import drop_near_duplicates
from ledgerwatch.llm.line_rules import apply_quality_rules
from ledgerwatch.llm.mixing import mix_sources
from ledgerwatch.llm.pieces import tokenize
from ledgerwatch.llm.pii import pseudonymise
from ledgerwatch.llm.settings import (
    DEFAULT_MIX_CONFIG,
    load_tokenizer_model,
    get_pseudonym_key,
    read_table,
)
from ledgerwatch.llm.words import null_to_empty
from ledgerwatch.sources.scratch import snapshot


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty and low-quality documents, and strip failing lines from the rest."""
    return _with_text_column(
        apply_quality_rules(pack_columns(docs, "text")).filter("kept"), "cleaned_text"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per near-duplicate cluster, keeping the smallest `doc_id`.

    Documents with no words are always retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with format-preserving pseudonyms. All rows are kept and null text stays null."""
    return _with_text_column(
        pseudonymise(pack_columns(docs, "text"), get_pseudonym_key(spark)), "text"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, up to three copies each. Null counts as a separate source."""
    packed_df = pack_columns(docs)
    columns = {name: col("original")[name] for name in ("doc_id", "source", "text")}
    return unpack_columns(
        mix_sources(packed_df.withColumns(columns), DEFAULT_MIX_CONFIG), {}
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, redacting secrets first so that a model cannot memorize them.

    `is_lossless` is true if the token ids decode to the redacted text. Null is treated as empty.
    """
    is_lossless = (col("decoded_text") == null_to_empty("text")).alias("is_lossless")
    tokens = tokenize(
        redact_secrets(docs.select("doc_id", "source", "text")), load_tokenizer_model()
    )
    return tokens.select("doc_id", "source", "n_tokens", "token_bytes", is_lossless)


STAGES = [
    ("quality_rules", keep_good_text),
    ("jaccard_join", keep_one_per_group),
    ("pii_pseudonyms", hide_personal_data),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = snapshot(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _with_text_column(packed_df: DataFrame, column: str) -> DataFrame:
    """Unpack documents, replacing `text` with `column` and recomputing `n_chars` if present."""
    updates = {"text": col(column), "n_chars": length(column).cast("bigint")}
    original_columns = packed_df.schema["original"].dataType.names
    return unpack_columns(
        packed_df,
        {name: value for name, value in updates.items() if name in original_columns},
    )
