"""Replace PII with format-preserving pseudonyms that are consistent across documents.

A pseudonym depends only on the key and the original value, so there is no mapping table to build,
shuffle or leak, and task retries produce the same output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from swapmill.llm.feistel import FeistelCipher
from swapmill.llm.personal_formats import PII_FORMATS
from swapmill.llm.runtime import prepare_session

_PII_PATTERN = re.compile(
    "|".join(
        f"(?P<{kind}>{pii_format.pattern})" for kind, pii_format in PII_FORMATS.items()
    ),
    re.ASCII,
)

# Every format fits on one line and contains a digit or "@", so other lines can be skipped.
_PII_PREFILTER_PATTERN = re.compile(r"[0-9@].*")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, ``n_replaced`` and the ``replaced`` spans per row.

    Valid card, bank account, social security and phone numbers, IPv4 addresses, dates and email
    addresses are replaced; see ``personal_formats``. Distinct values never share a pseudonym. Each
    span has a ``kind`` and zero-based code point offsets into the output text, with ``end`` exclusive.

    Null and empty texts are returned unchanged with no spans. Long texts are never truncated.
    Duplicate rows and rows with a null id are processed like any other.
    """
    return _rewrite(documents, FeistelCipher(key))


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise``. Dates may gain or lose a leading zero.

    A pseudonym is restored incorrectly if it happens to form another valid value together with an
    adjacent number.
    """
    return _rewrite(documents, FeistelCipher(key, inverse=True))


def _rewrite(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    prepare_session(documents.sparkSession)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(
        partial(_rewrite_batches, cipher=cipher),
        "doc_id long, text string, n_replaced long,"
        " replaced array<struct<kind: string, start: long, end: long>>",
    )


def _rewrite_batches(
    batches: Iterable[pa.RecordBatch], cipher: FeistelCipher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _replace_pii(text, cipher) if text else (text, [])
            for text in batch["text"].to_pylist()
        ]
        spans = pa.array([row_spans for _, row_spans in results], pa.list_(_SPAN_TYPE))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array([text for text, _ in results], pa.string()),
                "n_replaced": spans.value_lengths().cast(pa.int64()),
                "replaced": spans,
            }
        )


def _replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    for candidate in _PII_PREFILTER_PATTERN.finditer(text):
        for match, pseudonym in _find_valid_matches(
            text, text.rfind("\n", 0, candidate.start()) + 1, candidate.end(), cipher
        ):
            start = match.start() + length_delta
            parts += [text[last_end : match.start()], pseudonym]
            spans.append((match.lastgroup, start, start + len(pseudonym)))
            last_end = match.end()
            length_delta = length_delta + len(pseudonym) - len(match[0])
    return "".join([*parts, text[last_end:]]), spans


def _find_valid_matches(
    text: str, start: int, end: int, cipher: FeistelCipher
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid PII match between ``start`` and ``end`` with its pseudonym.

    A match may fail validation only because it includes an adjacent number, so it is retried with
    trailing space-separated groups removed. If that fails, the search resumes inside the match.
    """
    while match := _PII_PATTERN.search(text, start, end):
        start = match.start() + 1
        while (
            match
            and (pseudonym := PII_FORMATS[match.lastgroup].replace(match[0], cipher))
            is None
        ):
            last_space = text.rfind(" ", *match.span())
            match = (
                _PII_PATTERN.match(text, match.start(), last_space)
                if last_space >= 0
                else None
            )
        if match:
            start = match.end()
            yield match, pseudonym
