"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"given_text row chunk bytes key salt count size stripe draw turn offset lines x group".split(),
    *"score spans taken copy n_words removed_lines bucket node a.b".split(),
    *"part mask digest good labels blocks places term terms documents".split(),
]

# Null, empty and blank texts, unusual whitespace, multi-byte characters and UTF-16 surrogate pairs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\n\nÉté x \x1c😀 ÉTÉ\r\n",
    "x" * 300,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def lower_words(text: str | None) -> list[str]:
    return split_words(ascii_lower(text))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "e", "an"]
    word_ids = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
    langs: Sequence[str | None] | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow", plan))
