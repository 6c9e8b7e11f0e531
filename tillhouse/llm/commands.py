"""Jobs that run the corpus operators on tables specified by path or catalog name.

Each job writes a new Parquet table and fails if the output already exists. The table's
``_report.json`` records the number of rows read and written.

Jobs that train a model accept a ``model`` file path. The first run saves the fitted model there,
and later runs load it instead of retraining.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.progress import report
from tillhouse.llm import (
    chat_format,
    decontamination,
    embedding_dedup,
    html_extraction,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    token_counts,
)
from tillhouse.llm.model_store import load_or_fit_model
from tillhouse.llm.personal_data_examples import generate_synthetic_examples
from tillhouse.llm.tokenization import Tokenizer
from tillhouse.sources.tables import read_parquet, read_source


def extract_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    label: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Replace each page's HTML with its main text.

    The label column holds ground-truth text for some pages and is used to fit the weights.
    A model file persists the weights for later runs.
    """
    pages_df = read_source(spark, pages)

    def fit() -> html_extraction.Weights:
        return html_extraction.fit_weights(pages_df, label=label)

    weights = load_or_fit_model(spark, html_extraction.Weights, model, fit)
    return _publish(
        pages_df, html_extraction.with_main_text(pages_df, weights).drop("html"), output
    )


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = quality.THRESHOLD,
    metadata: tuple[str, ...] = (),
    model: str | None = None,
) -> DataFrame:
    """Train a quality classifier on the labels and keep all documents that meet the threshold.

    A model file persists the classifier for later runs, which then skip reading the labels.
    """
    docs_df = read_source(spark, documents)

    def fit() -> quality.QualityModel:
        return quality.fit_quality_model(docs_df, read_source(spark, labels), metadata)

    classifier = load_or_fit_model(spark, quality.QualityModel, model, fit)
    return _publish(
        docs_df, quality.drop_low_quality(docs_df, classifier, threshold), output
    )


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    radius: int = simhash.RADIUS,
    shingle_words: int = simhash.SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within the given Hamming radius."""
    docs_df = read_source(spark, documents)
    return _publish(
        docs_df, simhash.drop_near_duplicates(docs_df, radius, shingle_words), output
    )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    output: str,
    threshold: float = embedding_dedup.SIMILARITY_THRESHOLD,
    shard_size: int = embedding_dedup.SHARD_SIZE,
) -> DataFrame:
    """Compute each vector's near-duplicate count and the minimum ID in its group."""
    embeddings_df = read_source(spark, embeddings)
    groups_df = embedding_dedup.find_near_duplicate_vectors(
        embeddings_df, threshold, shard_size
    )
    return _publish(embeddings_df, groups_df, output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    window_words: int = decontamination.NGRAM_SIZE,
    item_texts: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark's text columns."""
    docs_df = read_source(spark, documents)
    benchmark_df = read_source(spark, benchmark)
    ngrams_df = decontamination.build_benchmark_ngrams(
        benchmark_df, window_words, texts=item_texts
    )
    return _publish(
        docs_df, decontamination.drop_contaminated(docs_df, ngrams_df), output
    )


def redact_personal_data(
    spark: SparkSession,
    documents: str,
    output: str,
    examples: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders.

    The examples are texts with labelled spans. If omitted, the detector trains on synthetic data.
    A model file persists the detector for later runs.
    """
    docs_df = read_source(spark, documents)

    def fit() -> personal_data.Detector:
        training_df = (
            generate_synthetic_examples(spark)
            if examples is None
            else read_source(spark, examples)
        )
        return personal_data.fit_detector(training_df)

    detector = load_or_fit_model(spark, personal_data.Detector, model, fit)
    return _publish(
        docs_df, personal_data.redact_personal_data(docs_df, detector), output
    )


def scan_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    false_discovery_rate: float = secret_scan.FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Locate credentials and other high-entropy strings in each document."""
    docs_df = read_source(spark, documents)
    return _publish(
        docs_df, secret_scan.scan_secrets(docs_df, false_discovery_rate), output
    )


def redact_secrets(
    spark: SparkSession,
    documents: str,
    output: str,
    false_discovery_rate: float = secret_scan.FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace credentials and other high-entropy strings with a placeholder."""
    docs_df = read_source(spark, documents)
    return _publish(
        docs_df, secret_scan.redact_secrets(docs_df, false_discovery_rate), output
    )


def count_tokens(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    cache: str,
    output: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens, encoding only texts missing from the cache directory."""
    docs_df = read_source(spark, documents)
    counts_df = token_counts.count_tokens(
        docs_df, Tokenizer(tokenizer, tokenizer_dir), cache
    )
    return _publish(docs_df, counts_df, output)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    tokenizer_dir: str | None = None,
    capacity: int = packing.SEQUENCE_TOKENS,
    end_id: int = packing.END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into padded training sequences."""
    docs_df = read_source(spark, documents)
    chunks_df = packing.chunk_documents(
        docs_df, Tokenizer(tokenizer, tokenizer_dir), capacity, end_id
    )
    sequences_df = packing.assemble_sequences(
        packing.assign_chunks_to_sequences(chunks_df, capacity), capacity, pad_id
    )
    return _publish(docs_df, sequences_df, output)


def format_chats(
    spark: SparkSession,
    turns: str,
    output: str,
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Format conversations as training text, with a loss mask over the given roles' messages."""
    turns_df = read_source(spark, turns)
    return _publish(
        turns_df, chat_format.format_conversations(turns_df, loss_roles), output
    )


def _publish(source: DataFrame, result_df: DataFrame, output: str) -> DataFrame:
    result_df.write.parquet(output)
    written_df = read_parquet(result_df.sparkSession, output, result_df.schema)
    report(
        result_df.sparkSession,
        output,
        rows_read=source.count(),
        rows_written=written_df.count(),
    )
    return written_df
