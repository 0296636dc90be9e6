"""Small test corpora. All text is synthetic, generated from syllables."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "north": "ka ko ku ska skå ny lø ter ved rik".split(),
    "south": "ma mi ña lo ría ción que be ba os".split(),
    "east": "да ко ни мо ра ти ве жу ст ый".split(),
}
# Names that collide with the operators' intermediate and output columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key handle group draw slice count before size score shard slot target copies source_size rank secrets spans"
    " lang_pred found overlap contaminated digest payload chunk pieces node first stays _salt _0 a.b"
).split()


def generate_words(seed: object, length: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed}/{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    positions = set(positions)
    return [
        f"edit{tag}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty, blank and very long texts, unusual characters, and null and duplicate IDs."""
    duplicate_text = text(generate_words("twice", 40))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, text(generate_words("long", 200_000))),
        (9005, "x" * 300_000),
        (9006, "naïve café 😀 \x00   İstanbul 東京"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, text(generate_words("one", 30))),
        (9008, text(generate_words("other", 30))),
        (None, text(generate_words("unnamed", 30))),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with extra columns that have conflicting names or a map type."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that each extra column appears once and is unchanged, unless the operator overwrites it."""
    assert Counter(result.columns).most_common(1)[0][1] == 1
    row = result.first().asDict()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_columns
    ) and row["tags"] == {"k": 1}
