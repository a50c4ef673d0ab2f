"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "n_words failures kept label cell bag digest anchor shard start block ids score lang_pred guess"
    " kinds n_bytes n_tokens n_copies item_id draw number host wrapper entry month _salt"
    " conversation segment place content parts symbols cost runs period"
).split()


def random_text(n_words: int, seed: int, alphabet: str = "aeioubdfgklmnprst") -> str:
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(2))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to ``doc_id`` and ``text``."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or ["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


EDGE_CASE_ROWS = [
    (-5, None),
    (1, ""),
    (2, " \n\t\r "),
    (3, "one"),
    (4, random_text(80, 4)),
    (4, random_text(80, 4)),
    (5, random_text(80, 4)),
    (6, "naïve café 日本語のテキスト 🙂 \x00 Ελληνικά İstanbul " * 9),
    (7, random_text(60_000, 7)),
    (8, "a" * 70_000),
    (2**62, random_text(70, 9)),
    (None, random_text(70, 9)),
    (None, None),
]


def make_chat_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of chat turns with extra columns to expose name collisions."""
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def group_by_conversation(
    rows: Iterable[tuple],
) -> dict[int | None, list[tuple[int | None, str, str]]]:
    """Return sorted ``(turn, role, text)`` tuples per conversation. Null strings become empty."""
    grouped: dict[int | None, list] = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(
            key=lambda row: (
                row[0] is not None,
                row[0],
                row[1].encode(),
                row[2].encode(),
            )
        )
    return grouped


EDGE_CASE_TURNS = [
    (1, 1, "assistant", None),
    (1, None, None, "No number and no role."),
    (1, 0, "user", ""),
    (2, 0, "user", "Twice the same."),
    (2, 0, "user", "Twice the same."),
    (2, 0, "user", "Another with that number"),
    (2, 7, "assistant", "naïve 日本語 🙂 \x00 done!\n"),
    (3, 0, "user", random_text(60_000, 3)),
    (3, 1, "assistant", random_text(60_000, 4) + "."),
    (4, -300, "tool", " \t\r\n"),
    (4, 2**40, "system", "Far apart?"),
    (None, 0, "assistant", "No id."),
    (None, 1000, "user", "No id either."),
]
