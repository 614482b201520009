"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import session_settings
from tests.support import get_dataset_dir

Document = tuple[int | None, str | None]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "key block row count counts label line place document digest numbers kept score secrets "
    "fingerprint token_ids start length queue draw n_words n_removed spans vector size"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and long text, unusual characters, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r\n"),
        (9004, "word"),
        (9005, "a\x00b c d\x1ce\x85f 😀😀 é İ ΟΔΟΣ 日本語 don't  it's\n\n  2024 "),
        (9006, random_text(9006, 30_000)),
        (9007, random_text(9007, 120)),
        (9007, random_text(9007, 120)),
        (9008, random_text(9008, 90)),
        (9008, random_text(9009, 90)),
        (None, random_text(9010, 80)),
        (None, random_text(9011, 80)),
        (None, None),
        (-(2**62), "x" * 20_000),
        (2**62, "ha " * 3_000),
    ]


def load_generated_documents(scale: str = "sf0.001") -> list[Document]:
    """Load the documents from the generated dataset at the given scale factor."""
    table = pq.read_table(
        f"{get_dataset_dir(scale)}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[Document],
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources or [None] * len(rows), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for _, t in rows], pa.int64()
            ),
        }
    )
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def labels(
    spark: SparkSession, rows: Sequence[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, label) pairs."""
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "label"]))


@contextmanager
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def assert_same(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two collections contain the same rows, ignoring order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=repr) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            raise AssertionError(f"{actual_row!r:.500} != {expected_row!r:.500}")
    assert len(actual_rows) == len(expected_rows)
