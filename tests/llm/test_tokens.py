import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, documents, generate_text, create_text_df
from tillhouse.llm import inputs, queries
from tillhouse.llm.token_counts import CACHE_SCHEMA, count_tokens
from tillhouse.llm.tokenization import Tokenizer

TOKENIZER_NAMES = (inputs.COUNTING_TOKENIZER, inputs.PACKING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!<|>aZJΣİß1é😀",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_FRAGMENTS += map(
    chr, (0, 0x1C, 0x85, 0xA0, 0x301, 0x30C, 0x180E, 0x2003, 0x2028, 0x3000)
)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_reference_encoder(name):
    reference_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_cached_fragment_encoding_matches_full_text_encoding(name):
    reference_encode = load_reference_encoder(name)
    tokenizer = Tokenizer(name, memory_bytes=5000)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        encoded = tokenizer.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == list(map(reference_encode, texts))

    assert_matches_reference()


def test_context_dependent_tokenizer_encodes_full_texts(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(TOKENIZER_NAMES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    text = "one,two.three\nfour"
    encoded = Tokenizer("spaced.json", str(tmp_path)).encode(pa.array([text]))
    assert encoded.to_pylist() == [
        load_reference_encoder(tmp_path / "spaced.json")(text)
    ]


def test_query_matches_reference_tokenizer(spark, small_data):
    encode = load_reference_encoder(TOKENIZER_NAMES[0])
    rows_by_id = collect_by_id(queries.document_token_counts(spark, small_data))
    for doc in inputs.table(spark, small_data, "documents").collect():
        token_count = len(encode(doc.text))
        assert rows_by_id.pop(doc.doc_id)[1:] == (
            len(doc.text.encode()),
            token_count,
            token_count > 1024,
        )
    assert not rows_by_id


@pytest.mark.usefixtures("without_broadcast")
def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path):
    encode = load_reference_encoder(TOKENIZER_NAMES[0])
    tokenizer = Tokenizer(TOKENIZER_NAMES[0])
    cache_path = str(tmp_path / "cache")
    first_batch = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, None),
        (None, ""),
        (None, "<|endoftext|>"),
    ]
    second_batch = [(7, "a b"), (8, generate_text(1, 30_000))]
    for rows, cache_hits, cache_size in (
        (first_batch, set(), 3),
        (second_batch, {"a b"}, 4),
        ([], set(), 4),
    ):
        docs_df = create_text_df(spark, rows).withColumns(
            {"digest": F.lit(1), "n_tokens": F.lit(2)}
        )
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text)), text in cache_hits)
            for doc_id, text in rows
        ]
        actual = map(tuple, count_tokens(docs_df, tokenizer, cache_path).collect())
        assert sorted(actual, key=str) == sorted(expected, key=str)
        assert spark.read.parquet(cache_path).count() == cache_size


def test_cached_counts_are_scoped_to_their_tokenizer(spark, tmp_path):
    docs_df = documents(spark, ["  Two words "])
    tokenizer = Tokenizer(TOKENIZER_NAMES[0])
    # Seed the cache with a deliberately wrong count to verify that hits are not re-encoded.
    cache_df = spark.range(2).select(
        F.unhex(F.sha2(F.lit("Two words"), 256)), F.lit(99).cast("long")
    )
    cache_df.toDF(*CACHE_SCHEMA.names).write.parquet(
        f"{tmp_path}/tokenizer={tokenizer.version}"
    )
    hit_df = count_tokens(docs_df, tokenizer, str(tmp_path), normalise=F.trim)
    assert hit_df.collect() == [(0, 9, 99, True)]
    miss_df = count_tokens(
        docs_df, Tokenizer("piece_bpe_32k.model"), str(tmp_path), normalise=F.trim
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    assert miss_df.collect() == [
        (0, 9, len(reference_tokenizer.encode("Two words")), False)
    ]
