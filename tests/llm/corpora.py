"""Small synthetic corpora of random words for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mendline.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and trailing  ",
    "tab\tand\nnew  line\r\n\r\n end ",
    "non breaking  spaces \u0085 and \x1f controls \x00 too",
    "naïve café ÉCOLE 日本語のテキスト 😀😀 emoji",
    "it's <|endoftext|> we'll  'd <s> 12 345",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "id row word bits mask digest document count size weight node block kept score spans position".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(chance: random.Random, count: int) -> list[str]:
    syllables = [
        "an",
        "ber",
        "co",
        "dí",
        "el",
        "for",
        "ing",
        "lu",
        "ment",
        "on",
        "pre",
        "sta",
        "the",
        "ve",
    ]
    return [
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    return " ".join(random_words(chance, count))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
