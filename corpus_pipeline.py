"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the columns of ``docs``. Null or empty texts have no language
and are dropped in the first stage, duplicate rows are dropped in the second, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.sql_text import quoted
from tripmill.llm.jaccard import drop_near_duplicates
from tripmill.llm.language import LanguageProfiles
from tripmill.llm.mixing import mix_sources
from tripmill.llm.packing import pack_documents
from tripmill.llm.pii import redact_personal_data
from tripmill.llm.queries import END_ID, WORD_VOCABULARY
from tripmill.llm.tokens import Encoder, resolve_tokenizer_path
from tripmill.runtime import (
    ensure_min_parallelism,
    releasing_shuffles,
    stage_as_parquet,
)
from tripmill.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop texts with no score above chance level."""
    return LanguageProfiles.fit(docs).relabel(ensure_min_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, linking by five-word shingle Jaccard similarity >= 0.75."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type and recompute ``n_chars``."""
    redacted = redact_personal_data(ensure_min_parallelism(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies of a document share its ID."""
    return mix_sources(docs).select(*map(quoted, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and training steps, returning the pieces with their token IDs."""
    packing = pack_documents(
        docs, Encoder(spark, resolve_tokenizer_path(WORD_VOCABULARY), END_ID)
    )
    return packing.scheduled_pieces().withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = stage_as_parquet(result)
    return docs
