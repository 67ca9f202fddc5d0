from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swapmill.llm import quality, queries
from swapmill.llm.sql import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    make_documents_df,
    random_text,
    split_words,
)
from tests.llm.duck import count_sql_rows

_LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 19),
    "repeated_passages": " ".join([random_text(2, 30, 30)] * 2),
    "symbol_heavy": random_text(3, 60).replace(" ", "### "),
    "repeated_lines": random_text(4, 200, 200) + "\nhome\nhome\nhome\nhome",
    "shouting": random_text(5, 60).upper(),
    "few_letters": " ".join(f"{number:05d}" for number in range(60)),
    "odd_word_length": random_text(6, 400).replace(" ", ""),
    "control_characters": random_text(7, 60).replace("a", "\x07"),
    "stuttering": " ".join(
        word for word in random_text(8, 20).split() for _ in range(3)
    ),
}


def reference_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *_LOW_QUALITY_TEXTS.values(),
        random_text("clean", 20),
        random_text("clean too", 300),
        "### ###",
    ]
    path = str(tmp_path_factory.mktemp("quality") / "ledger")
    quality.build_metrics_table(make_documents_df(spark, enumerate(texts)), path)
    return spark.read.parquet(path)


def test_edge_case_metrics_match_reference(odd_documents):
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert counted(quality.build_metrics_table(odd_documents), *columns) == expected


def test_low_quality_texts_fail_expected_rule_and_clean_texts_pass(ledger):
    verdicts = quality.apply_policy(ledger).orderBy("doc_id").collect()
    assert [row.rejected_by for row in verdicts[:-1]] == [*_LOW_QUALITY_TEXTS, "", ""]
    assert [row.doc_id for row in verdicts if row.kept] == [
        len(_LOW_QUALITY_TEXTS),
        len(_LOW_QUALITY_TEXTS) + 1,
    ]


def test_ablations_report_effect_of_toggling_each_rule(ledger):
    failure_masks = [row.failures for row in ledger.collect()]

    def count_passing(rules: set[str]) -> int:
        return sum(not mask & quality.build_rule_mask(rules) for mask in failure_masks)

    rows = quality.compute_ablations(ledger).collect()
    assert len(rows) == len(quality.POLICIES) * len(quality.RULES)
    for row in rows:
        rules = set(quality.POLICIES[row.policy_version - 1].rules)
        assert (row.enforced, row.n_kept) == (row.rule in rules, count_passing(rules))
        assert row.n_decided == abs(
            count_passing(rules ^ {row.rule}) - count_passing(rules)
        )
        assert row.n_failed == len(failure_masks) - count_passing({row.rule})
        if row.rule == "too_short":
            assert row.always_with == quality.build_rule_mask(["brief"])


def test_stale_metrics_table_is_rejected_until_rules_are_reevaluated(ledger):
    base_mask = quality.BASE_POLICY.mask
    stale_df = ledger.withColumns(
        {
            "evaluated": F.lit(base_mask),
            "failures": F.col("failures").bitwiseAND(base_mask),
        }
    )
    assert (
        quality.apply_policy(stale_df, quality.BASE_POLICY).where("NOT kept").count()
        == 3
    )
    with pytest.raises(PySparkException, match="older than a rule"):
        quality.apply_policy(stale_df).collect()
    assert counted(quality.apply_policy(quality.evaluate_rules(stale_df))) == counted(
        quality.apply_policy(ledger)
    )


def test_filter_matches_metrics_table_and_preserves_columns(odd_documents):
    filtered_df = quality.filter_by_policy(odd_documents)
    verdicts_df = quality.apply_policy(quality.build_metrics_table(odd_documents))
    assert filtered_df.columns == odd_documents.columns
    assert counted(filtered_df, "doc_id", "kept") == counted(
        verdicts_df.where("kept"), "doc_id", "'theirs'"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_empty_results(no_documents):
    assert quality.compute_ablations(
        quality.build_metrics_table(no_documents)
    ).isEmpty()
    assert quality.filter_by_policy(no_documents).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert counted(queries.quality_verdicts(spark, sample_dir)) == count_sql_rows(
        QUALITY_VERDICTS_SQL, sample_dir
    )
