"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_key",
        "words",
        "lines",
        "row",
        "size",
        "start",
        "spans",
        "block",
        "count",
        "found",
    ),
    *(
        "fingerprint",
        "kept",
        "document",
        "copies",
        "n_removed",
        "n_words",
        "part",
        "host",
        "a.b",
    ),
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Two\tWORDS"),
    (905, "ÄÖ ẞ İ no break \U0001f600 nul\x00byte unit\x1fseparator next\x85line"),
    (906, "y" * 5000 + "1 " + "y" * 5000 + "2"),
    (907, "this row is stored twice " * 12),
    (907, "this row is stored twice " * 12),
    (907, "and its id also names quite another text"),
    (None, "a row without an id " * 12),
    (-5, "the smallest id of all"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words, with occasional line breaks between them."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() for i in range(0, n_words, 12)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns with conflicting names."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")
