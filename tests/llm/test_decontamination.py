import hashlib
import re
import string

from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    create_text_df,
)
from tillhouse.llm import inputs, queries
from tillhouse.llm.decontamination import (
    build_benchmark_ngrams,
    drop_contaminated,
    with_overlap,
)
from tillhouse.sources.tables import create_literal_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# The questions and answers are synthetic test data.
QUESTION = "Which of the twelve painted gates of Zürn opens only after the third bell?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (2, "green gate"),
    (3, "?!"),
    (4, None),
    (None, "lost id"),
]


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_overlaps(texts, items):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for tokens in map(words, texts):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def create_ngrams_df(spark, items):
    return build_benchmark_ngrams(
        create_literal_df(spark, items, "item_id long, text string")
    )


def test_query_matches_brute_force_ngram_lookup(spark, medium_data):
    docs = inputs.table(spark, medium_data, "documents").collect()
    items = inputs.table(spark, medium_data, "benchmark").collect()
    result_df = queries.benchmark_overlap(spark, medium_data)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("EvalPython") == 1
    )
    actual = collect_by_id(result_df)
    for doc, (n_words, n_hit, ids) in zip(
        docs, reference_overlaps([row.text for row in docs], items)
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert actual[doc.doc_id][1:6] == (n_words, n_hit, len(ids), digest, n_hit > 0)
    assert any(row.contaminated for row in actual.values())


def test_edge_case_overlaps_match_for_single_and_sharded_automata(spark):
    texts = [None, "", "...", "evergreen gate", "GREEN_gate green\ngates", "a lost id"]
    texts += [
        QUESTION.upper(),
        f"😀 {QUESTION[6:]} green gate",
        generate_text(1, 60_000) + QUESTION,
    ]
    docs = documents(spark, texts)
    ngrams_df = create_ngrams_df(spark, BENCHMARK_ITEMS)
    baseline = [row.overlap for row in with_overlap(docs, ngrams_df).collect()]
    assert [row[:3] for row in baseline] == list(
        reference_overlaps(texts, BENCHMARK_ITEMS)
    )
    sharded_rows = (
        with_overlap(docs, ngrams_df, automaton_bytes=250).orderBy("doc_id").collect()
    )
    assert [row.overlap for row in sharded_rows] == baseline


def test_handles_long_text_repeating_ngrams_shared_by_many_items(spark):
    items_df = spark.range(5000).select(
        F.col("id").alias("item_id"), F.lit(QUESTION).alias("text")
    )
    docs = documents(spark, [f"{QUESTION} " * 20_000])
    overlap = with_overlap(docs, build_benchmark_ngrams(items_df)).first().overlap
    assert overlap.n_hit == overlap.n_words == 20_000 * len(words(QUESTION))
    assert overlap.item_ids == sorted(map(str, range(5000)))


def test_passage_offsets_refer_to_original_text(spark):
    leaked_text = "WHICH of -- the twelve\n\npainted gates of Zürn, opens only"
    text = f"😀é “Quiz”: {leaked_text}... never. The Green   Gate!"
    items_df = create_literal_df(
        spark, [(1, QUESTION, "green gate")], "id int, q string, a string"
    )
    ngrams_df = build_benchmark_ngrams(items_df, id_column="id", texts=["q", "a"])
    passages = (
        with_overlap(documents(spark, [text]), ngrams_df).first().overlap.passages
    )
    assert [text[span.start : span.end] for span in passages] == [
        leaked_text,
        "Green   Gate",
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [(1, QUESTION), (2, "clean"), (2, "clean"), (None, None)]
    docs = create_text_df(spark, rows).withColumn("overlap", F.lit(7))
    clean_df = drop_contaminated(docs, create_ngrams_df(spark, BENCHMARK_ITEMS))
    assert clean_df.collect() == [(*row, 7) for row in rows[1:]]
    assert drop_contaminated(docs, create_ngrams_df(spark, [])).count() == 4
    assert (
        drop_contaminated(
            documents(spark, []), create_ngrams_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
