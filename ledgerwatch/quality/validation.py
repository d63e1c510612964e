"""Row-level validation that assigns one verdict to every row in a batch.

The verdict is the first of these that applies, and `field` names the first failing column:

    LIMIT      a value does not fit its warehouse column (only with `check_limits`)
    UNFIT      like LIMIT, but for non-key columns (only with `check_values`)
    MISSING    a key is null, blank or 0
    FORMAT     a key does not match its pattern
    DUPLICATE  the row shares a unique key with an earlier CLEAN or EXISTS row
    ORPHAN     a foreign key matches neither a CLEAN nor a stored parent row
    EXISTS     one of the row's unique keys is already stored
    CLEAN      none of the above

Parent tables are validated before their children, so rejections cascade.

Literal mode reproduces legacy behaviour, for comparison with past runs. Foreign keys resolve only
to CLEAN or EXISTS parent rows in the batch. An orphan whose parent table has no well-formed rows
is NO_PARENT. Rejected rows are removed by value, so an exact duplicate also drops the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from ledgerwatch.operators.claims import deduplicate_on_any_key
from ledgerwatch.operators.joins import lookup_join, union_with_table_name, union_all
from ledgerwatch.quality import fields
from ledgerwatch.quality.references import find_dangling_references
from ledgerwatch.schema import STAGED_SPECS, Field, Tables, TableSpec
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.datasets import get_session
from ledgerwatch.sources.scratch import snapshot_with_count, snapshot
from ledgerwatch.sources.tables import empty_table

_IS_ELIGIBLE = "_unfit IS NULL AND _orphan IS NULL"
_CANDIDATE_SEQ = f"if({_IS_ELIGIBLE}, seq, NULL)"


@dataclass(frozen=True)
class Options:
    """Options for validating a batch.

    Attributes:
        scope: Columns that partition the rows into independently validated batches.
        check_limits: Reject rows that exceed the warehouse column limits before other checks.
        check_values: Apply the limit check to non-key columns only.
        trim_stored: Also trim stored string keys, for keys that earlier loads did not enforce.
        literal: Reproduce the legacy behaviour of past runs.
    """

    scope: tuple[str, ...] = ()
    check_limits: bool = False
    check_values: bool = False
    trim_stored: bool = False
    literal: bool = False

    @property
    def row_key(self) -> list[str]:
        return [*self.scope, "seq"]


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a batch.

    Attributes:
        judged: The input rows with `verdict`, `field` and `is_kept` added, by table spec.
        row_counts: The number of validated rows, by table name.
        unchecked: The batch tables that have no validation checks.
    """

    judged: Mapping[TableSpec, DataFrame]
    row_counts: Mapping[str, int]
    unchecked: Tables
    options: Options

    def verdicts(self, *columns: str) -> DataFrame:
        """Return the verdict of every row across all tables, plus any extra `columns`."""
        output_columns = [*self.options.row_key, "verdict", "field", *columns]
        return union_with_table_name(
            {s.name: df.select(*output_columns) for s, df in self.judged.items()}
        )

    def clean(self, *columns: str) -> dict[str, DataFrame]:
        """Return the valid rows by table, with trimmed keys, `seq` and any extra `columns`."""
        valid_tables = {
            spec.name: fields.trim_keys(spec, df.filter("is_kept")).select(
                *self.options.row_key, *spec.columns, *columns
            )
            for spec, df in self.judged.items()
        }
        return {**valid_tables, **self.unchecked}


def validate(
    batch: Tables,
    history: Tables | None = None,
    options: Options = Options(),
    specs: Sequence[TableSpec] = STAGED_SPECS,
) -> ValidationResult:
    """Validate a batch's tables against each other and the history, skipping missing tables.

    Each table's verdicts are materialized once, since its child tables and every report read them.
    """
    spark = get_session(batch)
    batch_specs = [spec for spec in specs if spec.name in batch]
    parent_filter = (
        "verdict IN ('CLEAN', 'EXISTS')" if options.literal else "verdict = 'CLEAN'"
    )
    validated, row_counts = {}, {}

    def validate_and_snapshot(spec: TableSpec) -> None:
        parents = {
            name: validated[name].filter(parent_filter)
            for name in spec.parents
            if name in validated
        }
        df = validate_table(spec, batch[spec.name], parents, history or {}, options)
        df = df.drop("winner").withColumn("is_kept", expr("verdict = 'CLEAN'"))
        if options.literal:
            df = _drop_rows_matching_rejected(
                spec, snapshot(_flag_absent_parents(spec, df, validated))
            )
        validated[spec.name], row_counts[spec.name] = snapshot_with_count(df)

    for level_specs in _group_by_dependency_level(batch_specs):
        run_concurrently(spark, validate_and_snapshot, level_specs)
    unchecked = {name: batch[name] for name in batch if name not in validated}
    return ValidationResult(
        {spec: validated[spec.name] for spec in batch_specs},
        row_counts,
        unchecked,
        options,
    )


def validate_table(
    spec: TableSpec,
    df: DataFrame,
    parents: Tables,
    history: Tables,
    options: Options = Options(),
) -> DataFrame:
    """Add `verdict`, `field` and `winner`, the `seq` of the row that deduplication keeps.

    Args:
        parents: The batch rows that foreign keys may reference.
        history: The stored rows of this table and its parents. Missing tables are treated as empty.
    """
    stored_df = history.get(spec.name)
    if stored_df is None:
        stored_df = empty_table(df.sparkSession, spec.stored_schema)
    key_fields = {f"_key_{field.name}": field for field in spec.unique_keys}
    key_exprs = {key: fields.normalize_key(field) for key, field in key_fields.items()}
    flagged_df = df.withColumns(
        {"_unfit": _first_field_violation(spec, df, options), **key_exprs}
    )
    flagged_df = _flag_orphans(spec, flagged_df, parents, history, options)

    candidates_df = _build_dedup_candidates(flagged_df, list(key_fields), options.scope)
    for key, field in key_fields.items():
        stored_keys_df = stored_df.select(
            key_exprs[key] if options.trim_stored else field.name
        ).toDF(key)
        flagged_df = _flag_duplicate_keys(
            flagged_df, candidates_df, stored_keys_df, key, options.scope
        )

    is_duplicate = {key: f"{key}_winner < seq" for key in key_fields}
    duplicate_checks = [
        _violation_when(is_duplicate[key], "DUPLICATE", field)
        for key, field in key_fields.items()
    ]
    orphan_checks = [
        _violation_when(f"_orphan = {i}", "ORPHAN", f)
        for i, f in enumerate(spec.references)
    ]
    exists_checks = [
        _violation_when(f"{key}_stored", "EXISTS", field)
        for key, field in key_fields.items()
    ]
    winner_exprs = [
        f"if({is_duplicate[key]}, {key}_winner, NULL)" for key in key_fields
    ]
    winner_exprs += [f"_key_{spec.id}_winner", _CANDIDATE_SEQ]
    result_df = flagged_df.withColumn(
        "_finding",
        coalesce("_unfit", *duplicate_checks, *orphan_checks, *exists_checks),
    )
    return result_df.selectExpr(
        *df.columns,
        "coalesce(_finding.verdict, 'CLEAN') AS verdict",
        "_finding.field",
        f"coalesce({', '.join(winner_exprs)}) AS winner",
    )


def _violation_when(condition: Column | str, verdict: str, field: Field) -> Column:
    condition = expr(condition) if isinstance(condition, str) else condition
    return when(
        condition, expr(f"struct('{verdict}' AS verdict, '{field.name}' AS field)")
    )


def _first_field_violation(spec: TableSpec, df: DataFrame, options: Options) -> Column:
    """Return the `verdict` and `field` of the first failed field-level check, or null."""
    checks = []
    if options.check_limits or options.check_values:
        verdict, exempt_fields = (
            ("LIMIT", []) if options.check_limits else ("UNFIT", spec.keys)
        )
        limited_fields = [
            field
            for field in fields.get_size_limited_fields(spec)
            if field not in exempt_fields
        ]
        checks += [
            (fields.exceeds_limit(f, trimmed=f.unique), verdict, f)
            for f in limited_fields
        ]
        # JSON parsing has already nulled values that do not fit. A null key is reported as MISSING.
        parsed_fields = [
            f
            for f in spec.fields
            if f not in spec.keys and "unfit_fields" in df.columns
        ]
        checks += [
            (f"array_contains(unfit_fields, '{f.name}')", verdict, f)
            for f in parsed_fields
        ]
    for field in spec.keys:
        checks.append((isnotnull(fields.missing_reason(field)), "MISSING", field))
        if field.pattern:
            checks.append((fields.is_malformed(field), "FORMAT", field))
    return coalesce(*[_violation_when(*check) for check in checks])


def _flag_orphans(
    spec: TableSpec, df: DataFrame, parents: Tables, history: Tables, options: Options
) -> DataFrame:
    """Add `_orphan`: the index of the row's first foreign key without a parent row, or null."""
    if not spec.references:
        return df.withColumn("_orphan", expr("int(NULL)"))
    stored_tables = {} if options.literal else history
    dangling_df = find_dangling_references(
        spec, df, options.row_key, parents, stored_tables, options.scope
    )
    orphans_df = dangling_df.groupBy(*options.row_key).agg(
        F.min("place").alias("_orphan")
    )
    # Materialize, since both the deduplication candidates and the verdicts depend on it.
    return df.join(snapshot(orphans_df), options.row_key, "left")


def _build_dedup_candidates(
    df: DataFrame, keys: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return every row's keys and `seq`, plus a `bid` for eligible rows. The lowest `bid` is kept."""
    if len(keys) == 1:
        return df.withColumn("bid", expr(_CANDIDATE_SEQ))
    deduplicated_df = deduplicate_on_any_key(
        df.filter(_IS_ELIGIBLE), keys, "seq", scope
    )
    return union_all(
        [
            df.select(*scope, *keys, "seq"),
            deduplicated_df.withColumnRenamed("seq", "bid"),
        ]
    )


def _flag_duplicate_keys(
    df: DataFrame,
    candidates_df: DataFrame,
    stored_keys_df: DataFrame,
    key: str,
    scope: Sequence[str],
) -> DataFrame:
    """Add `<key>_stored` and, for duplicated key values, the `seq` to keep as `<key>_winner`.

    Only the few key values that are duplicated or already stored are joined back to the rows.
    """
    aggregations = [expr(f"min(bid) AS {key}_winner"), expr("count(seq) AS _rivals")]
    stored_keys_df = stored_keys_df.withColumn(f"{key}_stored", lit(True))
    if scope:
        duplicates_df = (
            candidates_df.groupBy(*scope, key)
            .agg(*aggregations)
            .filter("_rivals > 1")
            .drop("_rivals")
        )
        return lookup_join(
            lookup_join(df, duplicates_df, [*scope, key]),
            stored_keys_df.distinct(),
            [key],
        )
    conflicts_df = (
        union_all([candidates_df.select(key, "seq", "bid"), stored_keys_df])
        .groupBy(key)
        .agg(*aggregations, expr(f"any({key}_stored) AS {key}_stored"))
        .filter(f"_rivals > if({key}_stored, 0, 1)")
    )
    return lookup_join(df, conflicts_df.drop("_rivals"), [key])


def _group_by_dependency_level(specs: Sequence[TableSpec]) -> Iterator[list[TableSpec]]:
    """Yield groups of table specs in topological order, with parents before their children."""
    pending = list(specs)
    while pending:
        pending_names = {spec.name for spec in pending}
        ready = [spec for spec in pending if pending_names.isdisjoint(spec.parents)]
        if not ready:
            raise ValueError(
                f"Tables refer to each other in a circle: {sorted(pending_names)}"
            )
        yield ready
        pending = [spec for spec in pending if spec not in ready]


def _flag_absent_parents(
    spec: TableSpec, df: DataFrame, validated: Tables
) -> DataFrame:
    is_well_formed = "verdict NOT IN ('LIMIT', 'MISSING', 'FORMAT')"
    absent_parents = [
        p
        for p in spec.parents
        if p not in validated or validated[p].filter(is_well_formed).isEmpty()
    ]
    is_parent_absent = col("field").isin(
        [f.name for f in spec.references if f.parent in absent_parents]
    )
    no_parent_verdict = when(expr("verdict = 'ORPHAN'") & is_parent_absent, "NO_PARENT")
    return df.withColumn("verdict", coalesce(no_parent_verdict, "verdict"))


def _drop_rows_matching_rejected(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Clear `is_kept` on rows equal to a rejected row. Only a DUPLICATE can equal a CLEAN row."""
    compared_columns = [
        fields.normalize_key(field) if field.unique else field.name
        for field in spec.fields
    ]
    df = df.withColumn("_content", struct(*compared_columns))
    duplicates_df = df.filter("verdict = 'DUPLICATE'").selectExpr(
        "_content", "true AS _copied"
    )
    return (
        lookup_join(df, duplicates_df.distinct(), ["_content"])
        .withColumn("is_kept", expr("is_kept AND _copied IS NULL"))
        .drop("_content", "_copied")
    )
