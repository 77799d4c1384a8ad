"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

Doc = tuple[int | None, str | None]

# Names the operators use for intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = [
    "owner",
    "variant",
    "others",
    "places",
    "cut",
    "found",
    "verdict",
    "bucket",
    "count",
    "host",
    "a.b",
]


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions in operators."""
    return with_conflicting_columns(
        spark.createDataFrame(list(docs), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def load_documents(folder: str) -> list[Doc]:
    return list(
        table(folder, "documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


def random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"wé{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_documents() -> list[Doc]:
    """Return documents with nulls, blanks, repeated words, duplicate rows and IDs, long text and shared passages."""
    passage = random_text(90, seed=1)
    return [
        (-5, None),
        (1, ""),
        (2, " \t\n\x0b"),
        (3, "One"),
        (6, "no\xa0break\x1c🙂 \u2003wide\x85 a🙂b"),
        (4, f"{random_text(40, 2)}\n{passage}"),
        (4, f"{random_text(40, 2)}\n{passage}"),
        (4, random_text(70, 3)),
        (None, f"{random_text(70, 3)} {random_text(80, 4)}"),
        (None, None),
        (7, "a " * 400),
        (8, "a b " * 300 + "a " * 20),
        (9, f"{random_text(80, 5)} between {random_text(80, 5)}"),
        (2**40, f"{random_text(30_000, 6)} {passage} {random_text(50, 7)}"),
        *(
            (
                100 + n,
                f"{random_text(n, 100 + n)}  {passage[3 * n :]}\t{random_text(30, 200 + n)}",
            )
            for n in range(30)
        ),
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
