"""Queries that run each operator on a table in a data directory and return a comparable report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.llm import (
    decontamination,
    html_extraction,
    inputs,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from tillhouse.llm.chat_audit import audit_conversations
from tillhouse.llm.chat_format import format_conversations
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.personal_data_candidates import KINDS as PERSONAL_KINDS
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenization import Tokenizer


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those in plain formats."""
    docs = inputs.table(spark, data_dir, "documents")
    scanned = personal_data.with_personal_data(
        docs, inputs.train_personal_data_detector(spark)
    )
    return _build_span_report(
        scanned, F.filter("spans", lambda span: span["is_plain"]), PERSONAL_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of those in known formats."""
    scanned = secret_scan.scan_secrets(inputs.table(spark, data_dir, "documents"))
    known_kinds = [kind for kind in secret_scan.KINDS if kind != "random"]
    return _build_span_report(
        scanned,
        F.filter("spans", lambda span: span["kind"].isin(known_kinds)),
        known_kinds,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = inputs.table(spark, data_dir, "pages")
    extracted = html_extraction.with_main_text(
        pages, html_extraction.fit_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", _cast_to_long(F.length("text"), "n_chars")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        inputs.table(spark, data_dir, "documents")
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 2048-token sequences."""
    tokenizer = Tokenizer(inputs.PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(
        inputs.table(spark, data_dir, "documents"), tokenizer
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs = inputs.table(spark, data_dir, "documents")
    overlaps = decontamination.with_overlap(
        docs, inputs.load_benchmark_ngrams(spark, data_dir)
    )
    passage_ranges = F.transform(
        "passages", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return overlaps.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        _cast_to_long(F.size("item_ids"), "n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(passage_ranges, ",").alias("passages"),
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss mask."""
    return audit_conversations(
        format_conversations(inputs.table(spark, data_dir, "conversations"))
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Uses an empty cache if no ``cache`` path is given."""
    counts = count_tokens(
        inputs.table(spark, data_dir, "documents"),
        Tokenizer(inputs.COUNTING_TOKENIZER, tokenizer_dir),
        cache or storage.create_scratch_dir(spark),
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out."""
    docs = inputs.table(spark, data_dir, "documents")
    return quality.with_quality(
        docs, inputs.train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and component within its label, and whether it is kept."""
    groups = find_near_duplicate_vectors(inputs.table(spark, data_dir, "embeddings"))
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select(
        "vec_id", "n_links", "component_id", is_canonical, "audited_recall"
    )


def _build_span_report(
    found: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return _cast_to_long(
            F.size(F.filter("base", lambda span: span["kind"] == kind)), f"n_{kind}"
        )

    def format_spans(spans_column: str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans_column, format_span), ",")

    return found.select("doc_id", "spans", base_spans.alias("base")).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _cast_to_long(value: Column, name: str) -> Column:
    return value.cast("long").alias(name)
