"""Small document tables for the corpus tests; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, places string, shard string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    """Invented prose of a given length, the same for the same seed."""
    pick = random.Random(seed)
    syllables = ["ba", "co", "du", "el", "fi", "gor", "hun", "is", "jo", "kla", "mer", "no"]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """``texts`` as a documents table with columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "p", "s", "k") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


#: Null and empty texts, a missing id, repeated rows, an id with two texts, ties, odd white space and letters, and a very long text.
ODD = [
    (1, None), (2, ""), (3, " \t\n "), (None, prose(1, 80)), (4, prose(1, 80)), (4, prose(1, 80)), (5, prose(2, 60)), (5, prose(3, 70)),
    (6, "one"), (7, "one"), (8, "\x0bÉtude ñandú\r\n" * 30), (9, prose(4, 60_000)), (10, prose(2, 60) + "\n" + prose(5, 30)), (-11, prose(5, 30)), (12, "a" * 5000),
]
