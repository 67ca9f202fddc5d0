"""Rule-based quality filtering: compute text metrics once, then apply policies to a stored bitmask.

``build_metrics_table`` is the only step that reads the texts. Policies, policy comparisons and
ablations use the ``failures`` bitmask, so trying another policy on a stored metrics table never
rescans the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapmill.llm import text
from swapmill.llm.arrays import GOLDEN_RATIO_64, RaggedArray, changes
from swapmill.llm.runtime import prepare_session, checkpoint, make_unique_column_name

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in an eight-word window that occurs more than once",
    "n_echoes": "words that equal the word before",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_controls": "ASCII control characters other than white space",
}

# Maps each rule to its SQL failure condition. A rule's position is its bit index in stored metrics
# tables, so this mapping is append-only: to change a threshold, add a new rule.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "control_characters": "100 * n_controls > word_chars",
    "stuttering": "100 * n_echoes > 40 * n_words",
    "digit_heavy": "100 * n_digits > 15 * word_chars",
    "brief": "n_words < 50",
    "very_long": "n_words > 100000",
}

_METRIC_BYTE_CLASSES = {
    "n_symbols": text.byte_class(SYMBOLS),
    "n_capitals": text.byte_class(string.ascii_uppercase.encode()),
    "n_digits": text.byte_class(string.digits.encode()),
    "n_controls": text.byte_class({*range(32), 127} - {*text.WHITESPACE}),
    "punctuation": text.byte_class(string.punctuation.encode()),
    "continuations": text.byte_class(range(0x80, 0xC0)),
}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raises ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return build_rule_mask(self.rules)

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
        "control_characters",
        "stuttering",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "digit_heavy", "brief", "very_long")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_metrics_table(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a table of ``doc_id``, all ``METRICS`` and the bitmask of failed ``RULES``.

    The table is written to ``path``, which must not exist, or by default to the shared scratch
    directory. Every input row produces one output row, including duplicates and rows with a null id.
    A null text is treated as empty: all counts are 0, so it fails ``too_short``. Long texts are never
    truncated.
    """
    spark = prepare_session(documents.sparkSession)
    with_metrics = documents.select(
        "doc_id", _build_metrics_struct(F.col("text")).alias("found")
    )
    metrics_df = evaluate_rules(with_metrics.select("doc_id", "found.*"))
    if path is None:
        return checkpoint(metrics_df)
    metrics_df.write.parquet(path)
    return spark.read.schema(metrics_df.schema).parquet(path)


def evaluate_rules(metrics_df: DataFrame) -> DataFrame:
    """Compute the ``evaluated`` and ``failures`` rule bitmasks from the metric columns.

    This also backfills a metrics table that was written before the latest rules were added.
    """
    bit_exprs = (
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    mask_exprs = {
        "evaluated": f"{build_rule_mask(RULES)}L",
        "failures": " | ".join(bit_exprs),
    }
    return metrics_df.withColumns(
        {name: F.expr(mask_expr) for name, mask_expr in mask_exprs.items()}
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``rejected_by`` (the policy's failed rules, comma-separated)."""
    failures = _get_failure_mask(policy.rules)
    failed_rules = [
        F.when(failures.bitwiseAND(build_rule_mask([name])) != 0, name)
        for name in policy.rules
    ]
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_rules),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with all their columns, in a single scan with no shuffle."""
    prepare_session(documents.sparkSession)
    row_col = make_unique_column_name(documents, "row")
    with_metrics = documents.select(
        F.struct("*").alias(row_col),
        _build_metrics_struct(F.col("text")).alias("found"),
    )
    evaluated_df = apply_policy(
        evaluate_rules(with_metrics.select(row_col, "found.*")), policy
    )
    return evaluated_df.where("kept").select(f"{row_col}.*")


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule on each policy. Returns no rows for an empty metrics table.

    ``n_failed`` counts the documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_decided`` and ``words_decided`` count the documents, and their words, whose outcome depends on
    this rule alone: they would be kept if an ``enforced`` rule were removed, or rejected if an
    unenforced rule were added. ``always_with`` is the bitmask of other rules that every failing
    document also fails, which identifies redundant rules.
    """
    failure_counts = metrics_df.groupBy(_get_failure_mask(RULES).alias("failures")).agg(
        F.expr("count(*) AS n"), F.expr("sum(n_words) AS words")
    )
    policy_rule_structs = ", ".join(
        f"struct({policy.version} AS policy_version, {policy.mask}L AS mask,"
        f" '{name}' AS rule, {build_rule_mask([name])}L AS bit)"
        for policy in policies
        for name in RULES
    )
    rule_outcomes = failure_counts.selectExpr(
        "*", f"inline(array({policy_rule_structs}))"
    ).selectExpr(
        "*",
        "mask & bit != 0 AS enforced",
        "failures & bit != 0 AS failed",
        "failures & (mask | bit) = bit AS decided",
    )
    return rule_outcomes.groupBy("policy_version", "rule", "enforced").agg(
        F.expr("sum(IF(failed, n, 0)) AS n_failed"),
        F.expr("sum(IF(failures & mask = 0, n, 0)) AS n_kept"),
        F.expr("sum(IF(decided, n, 0)) AS n_decided"),
        F.expr("sum(IF(decided, words, 0)) AS words_decided"),
        F.expr(
            "coalesce(bit_and(IF(failed, failures & ~bit, NULL)), 0) AS always_with"
        ),
    )


def _get_failure_mask(rules: Iterable[str]) -> Column:
    """Return the ``failures`` bitmask. An unevaluated rule fails the job rather than counting as passed."""
    mask = build_rule_mask(rules)
    stale_error = "raise_error('the ledger is older than a rule; run evaluate_rules')"
    return F.expr(f"IF(evaluated & {mask} = {mask}, failures, {stale_error})")


def _build_metrics_struct(text_col: Column) -> Column:
    """Return a struct column containing all ``METRICS``."""

    def compute_batch_metrics(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for _, text_slice in text.iter_text_slices(
                [pa.record_batch({"text": array})]
            ):
                metrics = _compute_metrics(text_slice)
                yield pa.StructArray.from_arrays(
                    [metrics[name] for name in METRICS], [*METRICS]
                )

    schema = ", ".join(f"{name} long" for name in METRICS)
    # Mark the UDF nondeterministic so Spark cannot copy it into a filter and evaluate it twice per row.
    return F.arrow_udf(compute_batch_metrics, schema).asNondeterministic()(
        text_col.cast("string")
    )


def _compute_metrics(texts: RaggedArray) -> dict[str, np.ndarray]:
    words = text.word_spans(texts)
    lines = text.line_spans(texts)
    byte_counts = {
        name: texts.where(text.is_in(texts.values, byte_class)).sizes
        for name, byte_class in _METRIC_BYTE_CLASSES.items()
    }
    word_chars = (
        RaggedArray(words.ends - words.starts, words.bounds).sums()
        - byte_counts["continuations"]
    )
    non_blank_lines = text.span_hashes(texts, lines).where(text.has_word(lines, words))
    word_hashes = text.span_hashes(texts, words)
    return byte_counts | {
        "n_words": word_hashes.sizes,
        "word_chars": word_chars,
        "n_lines": non_blank_lines.sizes,
        "n_dup_lines": non_blank_lines.sizes - non_blank_lines.distinct().sizes,
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_echoes": word_hashes.where(
            ~(changes(word_hashes.values) | changes(word_hashes.rows))
        ).sizes,
        "n_letters": word_chars
        - byte_counts["punctuation"]
        - byte_counts["n_digits"]
        - byte_counts["n_controls"],
    }


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    ngrams = text.shingle_hashes(word_hashes, REPEAT_WINDOW_WORDS)
    row_indices = ngrams.rows
    keys = ngrams.values + row_indices.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_ngrams = order[
        np.concatenate([duplicate_positions, duplicate_positions + 1])
    ]
    start_indices = (
        repeated_ngrams
        + (word_hashes.bounds - ngrams.bounds)[row_indices[repeated_ngrams]]
    )
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[start_indices + offset] = True
    return word_hashes.where(is_covered).sizes
