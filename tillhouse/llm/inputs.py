"""Read corpus tables from a data directory and train models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import decontamination, personal_data, quality
from tillhouse.llm.personal_data_examples import generate_synthetic_examples
from tillhouse.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<name>.parquet``, preserving their stored data types."""
    path = f"{data_dir}/{name}.parquet"
    stored_fields = {field.name: field for field in spark.read.parquet(path).schema}
    fields = [
        stored_fields.get(field.name, field)
        for field in StructType.fromDDL(TABLE_SCHEMAS[name])
    ]
    return read_parquet(spark, path, StructType(fields))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the training split, with ``n_chars`` as a metadata feature."""
    train_labels_df = table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(
        table(spark, data_dir, "documents"), train_labels_df, ["n_chars"]
    )


def load_benchmark_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-level 10-grams of the benchmark table."""
    return decontamination.build_benchmark_ngrams(table(spark, data_dir, "benchmark"))


def train_personal_data_detector(spark: SparkSession) -> personal_data.Detector:
    """Train the PII detector on synthetic examples, since the tables have no PII labels."""
    return personal_data.fit_detector(generate_synthetic_examples(spark))
