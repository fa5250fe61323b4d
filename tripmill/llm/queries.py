"""Predefined jobs that each apply one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.extraction import Extractor, labelled_layouts
from tripmill.llm.jaccard import JaccardJoin
from tripmill.llm.language import LanguageProfiles
from tripmill.llm.mixing import mix_sources
from tripmill.llm.packing import pack_documents
from tripmill.llm.pii import find_personal_data
from tripmill.llm.quality import BASIC_POLICY, RuleLedger
from tripmill.llm.token_files import TokenFiles
from tripmill.llm.tokens import Encoder, resolve_tokenizer_path
from tripmill.runtime import new_folder, ensure_min_parallelism
from tripmill.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# PII kinds that are reported regardless of context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the base kinds."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(ensure_min_parallelism(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and evaluate the basic and standard policies."""
    verdicts = RuleLedger.write(read_table(spark, data_dir, "documents")).verdicts()
    return verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASIC_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = Extractor.fit(labelled_layouts(spark)).extract(
        ensure_min_parallelism(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.eqNullSafe(True).alias("held_out")
    )
    profiles = LanguageProfiles.fit(docs.filter("NOT held_out"))
    return profiles.predict(ensure_min_parallelism(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (0.75 Jaccard threshold, five-word shingles)."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).components()


def token_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token IDs of all documents to ``folder`` and return a per-document summary."""
    encoder = Encoder(
        spark, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), END_ID
    )
    docs = read_table(spark, data_dir, "documents")
    files = TokenFiles.write(docs, folder or new_folder(spark, "tokens"), encoder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each piece's source, sequence position and training step."""
    encoder = Encoder(
        spark, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    packing = pack_documents(read_table(spark, data_dir, "documents"), encoder)
    pieces = packing.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "tier")
    return pieces.join(packing.steps(), "sequence_id").select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("doc_row", "tier", "step", "device"),
    )
