"""Pipeline that turns raw documents into packed training data.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing
the labels and the benchmark. Every stage except the last preserves its input columns, regardless
of their names, and every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.jobs.progress import report
from tillhouse.llm import (
    decontamination,
    inputs,
    packing,
    personal_data,
    quality,
    simhash,
)
from tillhouse.llm.tokenization import Tokenizer
from tillhouse.session import build_session
from tillhouse.sources.tables import read_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels table. Null text scores as empty."""
    return quality.drop_low_quality(docs, inputs.train_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping each group's lowest ID. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, inputs.load_benchmark_ngrams(spark, sf_dir)
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, recomputing ``n_chars`` only where the text changed."""
    detector = inputs.train_personal_data_detector(spark)
    return personal_data.redact_personal_data(docs, detector, length="n_chars")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs and sequence position. Null text counts as empty.

    ``packing.assemble_sequences`` turns the result into one padded row per sequence.
    """
    chunks = packing.chunk_documents(docs, Tokenizer(inputs.PACKING_TOKENIZER))
    return packing.assign_chunks_to_sequences(chunks).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is checkpointed as Parquet under ``output_dir`` (a scratch directory by
    default) and read by the next stage. Rerunning with the same ``output_dir`` resumes after the
    last completed stage, so use a new directory for each corpus. Stage outputs are never
    overwritten. The ``_report.json`` in each stage directory records the rows read and written.
    """
    output_dir = output_dir or storage.create_scratch_dir(spark)
    progress_file = f"{output_dir}/_progress.json"
    progress = storage.read_marker(spark, progress_file) or {
        "attempt": 0,
        "finished": {},
    }
    progress["attempt"] += 1
    storage.write_marker(spark, progress_file, progress)
    docs = inputs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name in progress["finished"]:
            docs = spark.read.parquet(f"{output_dir}/{progress['finished'][name]}")
            continue
        result_df = stage(spark, docs, sf_dir)
        stage_dir = f"{name}-{progress['attempt']}"
        stage_path = f"{output_dir}/{stage_dir}"
        rows_read = docs.count()
        result_df.write.parquet(stage_path)
        docs = read_parquet(spark, stage_path, result_df.schema)
        report(spark, stage_path, rows_read=rows_read, rows_written=docs.count())
        progress["finished"][name] = stage_dir
        storage.write_marker(spark, progress_file, progress)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training data."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a table for each stage"
    )
    args = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
