"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

Document = tuple[int | None, str | None]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve", "pa", "du"],
    "bb": ["sch", "ung", "ver", "ein", "öch", "ßt", "ach", "ürz", "heit", "pf"],
    "cc": ["eau", "oi", "é", "tion", "que", "ère", "aux", "gn", "ç", "ille"],
}

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "block",
    "component",
    "copies",
    "count",
    "digest",
    "document",
    "fingerprint",
    "kept",
    "label",
    "n_tokens",
    "n_words",
    "queue",
    "rate",
    "score",
    "start",
    "target",
    "text_hash",
    "with.dot",
]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate texts/rows/ids, and special characters."""
    shared_text = generate_text("shared", 70)
    duplicate_text = generate_text("twice", 40)
    return [
        (-5, generate_text("first", 30) + "\n" + shared_text),
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, generate_text("long", 40_000)),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, duplicate_text),
        (9, generate_text("same id", 25)),
        (9, generate_text("other text", 25)),
        (None, shared_text),
        (None, generate_text("no id", 20)),
        (None, None),
        (
            10,
            "é€😀 ÉTÉ\xa0nbsp\u2003em \x00nul\x1cfs ▁low <|endoftext|> <s> it's  \n\n 12,5 "
            * 3,
        ),
        (11, "ab" * 3000),
        (12, "x" + "ab" * 100),
        (13, "12345 67890 !!! ???"),
        (
            2**62,
            generate_text("before", 15)
            + " "
            + shared_text
            + " "
            + generate_text("after", 15),
        ),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a null language and source, the text length, and columns that may cause name clashes."""
    null_cols = [lit(None).cast("string").alias(name) for name in ("lang", "source")]
    clashing_cols = [
        create_map(lit(name), lit(1)).alias(name) for name in CLASHING_COLUMNS
    ]
    return docs.select(
        "*", *null_cols, length("text").cast("long").alias("n_chars"), *clashing_cols
    )


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
