"""Helpers for building small document DataFrames. All texts are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import get_physical_plan
from tripmill.llm.tokens import resolve_tokenizer_path
from tripmill.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  two\tTHREE\n\nfour \n",
    "é É 😀 中文 a\N{NO-BREAK SPACE}b \N{IDEOGRAPHIC SPACE} c\x00d",
    "x" * 20_000,
    "again " * 3_000,
]


def prose(
    n_words: int, seed: object, syllables: str = "ka ri to mu sel an vo pe du lix"
) -> str:
    rng = random.Random(str(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(
        spark, [(*pair, None, None, None) for pair in pairs], DOCUMENT_SCHEMA
    )


def reference_token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def bytes_to_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_no_python_udf_or_cartesian(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "Cartesian")
    )
