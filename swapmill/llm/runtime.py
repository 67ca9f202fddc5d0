"""Session setup, text selection and checkpointing helpers for the corpus operators."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.scratch import broadcast_if_small, new_scratch_path, write_and_count
from swapmill.session import configure_session
from swapmill.store.files import FileSystem

# Join key from text positions back to their source row. The hash distinguishes rows that share an id.
ROW_KEY = ["doc_id", "text_hash"]

# Spark limits Arrow batches by row count, a poor proxy for size when one text may be a whole book.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

_CHECKPOINT_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never read again once the result is checkpointed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_initialized_contexts: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship this library to the Python workers once per SparkContext."""
    configure_session(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)
    if spark.sparkContext not in _initialized_contexts:
        path = new_scratch_path(spark, "library") + ".zip"
        FileSystem(spark, path).write_bytes(path, _zip_library())
        spark.sparkContext.addPyFile(path)
        _initialized_contexts.add(spark.sparkContext)
    return spark


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    return buffer.getvalue()


def select_texts(documents: DataFrame) -> DataFrame:
    """Prepare the session and select ``doc_id`` and ``text``, replacing null text with an empty string."""
    prepare_session(documents.sparkSession)
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Like ``select_texts``, but drop rows with a null id, which cannot be ordered within the corpus."""
    return select_texts(documents).where("doc_id IS NOT NULL")


def find_duplicate_ids(documents: DataFrame) -> DataFrame | None:
    """Return the duplicated ``doc_id`` values, checkpointed for a join, or None if there are none (the usual case)."""
    id_counts = documents.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids, count = checkpoint_and_count(
        id_counts.where("count > 1").select("doc_id")
    )
    return broadcast_if_small(duplicate_ids, count) if count else None


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Like ``select_texts_with_id``, but drop duplicate rows. Only rows that share an id are compared."""
    texts = select_texts_with_id(documents)
    if (duplicate_ids := find_duplicate_ids(texts)) is None:
        return texts
    return texts.join(duplicate_ids, "doc_id", "left_anti").union(
        checkpoint(texts.join(duplicate_ids, "doc_id").distinct())
    )


def with_row_key(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_hash", F.xxhash64("text"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to shared storage, where it survives executor loss, and return it with its row count."""
    with _override_conf(df.sparkSession, _CHECKPOINT_CONF):
        return write_and_count(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back."""
    return checkpoint_and_count(df)[0]


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for a broadcast join if it has few enough rows, or a shuffle join otherwise."""
    return broadcast_if_small(*checkpoint_and_count(df))
