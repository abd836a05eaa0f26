"""Test repetition metrics against hand-computed values and the reference SQL."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.llm import queries
from hazeline.llm.quality import assess_quality, drop_low_quality
from hazeline.llm.queries_sql import REPETITION_QUALITY
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text


def test_quality_metrics_for_short_text(corpus):
    (row,) = assess_quality(corpus(["é b c\n \n \né b c\né b c \n<d>"])).collect()
    assert (row.n_words, row.word_chars, row.n_symbols) == (10, 12, 2)
    assert (row.n_dup_lines, row.dup_line_chars, row.n_repeat_words) == (1, 3, 9)
    assert (row.dup_5gram_chars, row.dup_7gram_chars) == (9, 0)


def test_each_quality_rule_rejects_independently(corpus):
    passage = generate_random_text(0, 22)
    expected_flags = {
        generate_random_text(1, 50): (False, True),
        generate_random_text(1, 49): (True, False),
        f"{passage} {generate_random_text(2, 43)} {passage}": (True, False),
        f"{passage} {generate_random_text(2, 44)} {passage}": (False, False),
        f"{passage} {generate_random_text(2, 200)} {passage}": (False, True),
        generate_random_text(3, 60).replace(" ", " | "): (False, False),
        generate_random_text(4, 60).replace(" ", "\nmenuitem\n"): (False, False),
    }
    actual = collect_sorted_rows(
        assess_quality(corpus(list(expected_flags))), "doc_id", "base_failed", "kept"
    )
    assert [row[1:] for row in actual] == list(expected_flags.values())


def test_filter_preserves_duplicate_rows_and_columns_with_colliding_names(corpus):
    valid_text = generate_random_text(0, 80)
    docs = corpus(
        [valid_text, valid_text, valid_text, None, ""],
        [1, 1, None, 2, 3],
        kept="no",
        row=5,
        n_words=0,
    )
    assert_same_rows(drop_low_quality(docs), docs.filter("length(text) > 0"))
    assert drop_low_quality(corpus([])).isEmpty()


def test_query_matches_reference_sql(spark, tiny):
    assert_same_rows(
        queries.repetition_quality(spark, tiny), run_sql(tiny, REPETITION_QUALITY)
    )


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab é#\n\r", k=rng.randrange(400))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"{generate_random_text(0, 20_000)}\n" * 2,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    actual = queries.repetition_quality(spark, str(tmp_path))
    assert_same_rows(actual, run_sql(tmp_path, REPETITION_QUALITY))
