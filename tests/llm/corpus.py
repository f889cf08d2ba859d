"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tarmac.workspace import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "naïve café 日本語 😀 end",
    "a" * 5_000,
    "Same same",
    "Same same",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def prose(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    def random_word() -> str:
        return "".join(
            "abcdeéghik"[int(digit)] for digit in str(rng.randrange(vocabulary))
        )

    return " ".join(random_word() for _ in range(n_words))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, ids=None, partitions: int = 3):
    """Build a documents DataFrame, with ids defaulting to each text's index.

    The extra columns deliberately collide with column names that the operators use.
    """
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "clash", -1, -1, "clash")
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    schema = (
        "doc_id long, text string, kept string, block long, group long, seed string"
    )
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
