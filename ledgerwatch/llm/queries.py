"""Queries that run each corpus operator on a full dataset table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from ledgerwatch.llm import whitening
from ledgerwatch.llm.chat import format_chats, extract_loss_text, parse_turns
from ledgerwatch.llm.credentials import scan_secrets
from ledgerwatch.llm.embeddings import cluster_embeddings
from ledgerwatch.llm.fingerprints import fingerprint_documents
from ledgerwatch.llm.jaccard import cluster_by_jaccard
from ledgerwatch.llm.line_rules import apply_quality_rules
from ledgerwatch.llm.mixing import plan_mix
from ledgerwatch.llm.pieces import tokenize
from ledgerwatch.llm.pii import pseudonymise
from ledgerwatch.llm.settings import (
    DEFAULT_MIX_CONFIG,
    load_tokenizer_model,
    get_pseudonym_key,
    read_table,
)
from ledgerwatch.llm.substrings import remove_repeated_passages
from ledgerwatch.llm.toxicity import score_toxicity, train_toxicity
from ledgerwatch.llm.words import null_to_empty, normalize_whitespace

_BASE_SECRET_KINDS = ("assign", "access", "hex")
_GRID_STEPS = 256


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label (cosine threshold 0.93)."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"), threshold=0.93)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    return scan_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed from the output."""
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    segments_df = format_chats(turns).withColumn("turns", parse_turns("formatted"))
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    parsed_df = segments_df.withColumns(
        {"said": array_join(lines, ""), "loss": loss_text}
    )

    def hash_segments(column: str) -> Column:
        ordered_expr = f"sort_array(collect_list(struct(segment, {column}))).{column}"
        return expr(f"sha2(array_join({ordered_expr}, ''), 256)")

    return parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_segments("said").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_segments("loss").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(size("attachments")).alias("n_attachments"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words and return word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(_read_documents(spark, sf_dir), min_words=35)
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and links at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        _read_documents(spark, sf_dir), shingle_words=5, percent=80
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 1, 2 and 3."""
    return plan_mix(read_table(spark, sf_dir, "documents"), DEFAULT_MIX_CONFIG).report()


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and fraction removed by line rules."""
    return apply_quality_rules(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("line_faults").cast("bigint").alias("n_failed_lines"),
        "lost_share",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, sf_dir)
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return tokenize(_read_documents(spark, sf_dir), load_tokenizer_model()).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the list of pseudonyms it contains."""
    return pseudonymise(_read_documents(spark, sf_dir), get_pseudonym_key(spark))


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each valid vector onto the first four whitened components and report fit metrics.

    Entries are quantised by rounding down to multiples of 1/256, and the quantised vectors are
    deduplicated before fitting. `deviation` is the squared distance from the mean of those `n`
    vectors, multiplied by n squared. It is an exact integer, or null on bigint overflow.
    """
    quantised = transform(
        "embedding", lambda entry: floor(_GRID_STEPS * entry.cast("double"))
    )
    valid_df = read_table(spark, sf_dir, "embeddings").filter(
        whitening.is_valid_vector()
    )
    quantised_df = valid_df.select("vec_id", quantised.alias("embedding"))
    distinct_df = whitening.deduplicate_vectors(quantised_df)
    model = whitening.fit_whitening(distinct_df, max_components=4)

    deviation_df = quantised_df.withColumn(
        "deviation", _sum_squared_deviations(distinct_df, model.count)
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return (
        whitening.whiten(deviation_df, model)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(explained, "place").alias("explained"),
            lit(whitening.identity_error(distinct_df, model)).alias("identity_error"),
        )
    )


def compute_revision_similarity(docs: DataFrame) -> DataFrame:
    """Compare the fingerprint of each `text` with those of `edited_text` and `next_text`."""
    return fingerprint_documents(
        docs, {"edited": "edited_text", "next": "next_text"}
    ).select(
        "doc_id",
        length(null_to_empty("text")).cast("bigint").alias("n_chars"),
        sha2(null_to_empty("edited_text"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def _sum_squared_deviations(vectors_df: DataFrame, count: int) -> Column:
    by_dimension = vectors_df.select(posexplode("embedding")).groupBy("pos")
    sums = sorted(
        by_dimension.agg(expr("try_cast(sum(decimal(0) + col) AS bigint)")).collect()
    )
    sum_literals = ", ".join(
        "NULL" if total is None else f"{total}L" for _, total in sums
    )
    diff_expr = f"try_subtract(try_multiply({count}L, coalesce(entry, 0)), total)"
    diffs_expr = f"zip_with(embedding, CAST(array({sum_literals}) AS array<bigint>), (entry, total) -> {diff_expr})"
    return expr(
        f"aggregate({diffs_expr}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
