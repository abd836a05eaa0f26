"""The stages together, on a corpus whose documents and credential are made up for the test."""

import corpus_pipeline
from tests.llm.texts import generate_random_text, unpack_ids


def test_pipeline_applies_all_stages_and_preserves_clean_text(
    spark, corpus, ids_of, tmp_path
):
    clean_text = generate_random_text(0, 300)
    shared_passage = generate_random_text(1, 51)
    prefix, suffix, secret_context = (
        generate_random_text(seed, 100) for seed in (2, 3, 4)
    )
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} again"),
        (3, "spam " * 100),
        (4, None),
        (5, f"{prefix}({shared_passage}"),
        (6, f"{shared_passage}){suffix}"),
        (None, f"{secret_context} password=made/up/for/the/test"),
    ]
    doc_ids, texts = zip(*rows)
    docs_df = corpus(texts, doc_ids, n_chars=0, kept=False, row=1, ids_crc32=2)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            assert doc_id not in tokens_by_doc
            tokens_by_doc[doc_id] = unpack_ids(row.ids)[start:stop]
    expected = {
        1: clean_text,
        5: f"{prefix}(",
        6: f"){suffix}",
        None: f"{secret_context} password=[SECRET]",
    }
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in expected.items()
    }


def test_stages_preserve_schema_on_empty_input(spark, corpus):
    docs_df = corpus([], lang="en", n_chars=0)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert stage(spark, docs_df, "").dtypes == docs_df.dtypes
    assert final_stage(spark, docs_df, "").isEmpty()


def test_redaction_updates_character_count(spark, corpus):
    docs_df = corpus(["é token=made/up/for/the/test"], n_chars=28)
    (row,) = corpus_pipeline.redact_secrets(spark, docs_df, "").collect()
    assert (row.text, row.n_chars) == ("é token=[SECRET]", 16)
