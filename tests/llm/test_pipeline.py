"""The pipeline output reflects every stage's filtering, and clean documents pass through unchanged."""

from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

import corpus_pipeline
from loanlens.workspace import find_paths, get_checkpoint_root, stage
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_sorted, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# This insult is made up for the test.
TOXIC_TEXT = "grelgash vorthrax grelgash"


def write_corpus_dir(
    spark: SparkSession,
    data_dir: Path,
    texts: list,
    labels: dict[int, int],
    benchmark_items: list[str],
) -> str:
    docs = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    table(spark, docs, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels.items(), "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_toxic_duplicate_and_contaminated_text_and_encodes_the_rest(
    spark, tmp_path, tokenizer_path
):
    generator = TextGenerator(9)
    original = generator.text(300)
    passage = generator.text(60)
    benchmark_item = generator.text(30)
    unique_texts = [generator.text(90) for _ in range(2)]
    cases = [
        (text, text)
        for text in [*(generator.text(60) for _ in range(100)), *EDGE_CASE_TEXTS]
    ]
    cases += [(f"{generator.text(60)} {TOXIC_TEXT}", False) for _ in range(25)]
    labels = {
        doc_id: int(expected_text is False)
        for doc_id, (_, expected_text) in enumerate(cases[:-5])
    }
    cases += [
        (original, original),
        (original, False),
        (generator.edited(original, 2), False),
    ]
    cases += [
        (f"{text} u{i} {passage}", f"{text} u{i}")
        for i, text in enumerate(unique_texts)
    ] + [(passage, False)]
    cases += [(f"{generator.text(100)} {benchmark_item}", False)]
    data_dir = write_corpus_dir(
        spark,
        tmp_path,
        [text for text, _ in cases],
        labels,
        [benchmark_item, generator.text(20)],
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_tokens = {
        doc_id: tokenizer.encode(expected_text or "").ids
        for doc_id, (_, expected_text) in enumerate(cases)
        if expected_text is not False
    }
    assert collect_sorted(corpus_pipeline.run_pipeline(spark, data_dir)) == [
        (doc_id, len(ids), ids) for doc_id, ids in expected_tokens.items()
    ]
    assert not find_paths(spark, f"{get_checkpoint_root(spark)}/loanlens/staging-*")


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, tokenizer_dir
):
    data_dir = write_corpus_dir(spark, tmp_path, [], {}, [])
    extra_columns = (
        "toxic string, kept string, n_words string, score string, token_ids string"
    )
    rows = [
        (None, None, None, None, None),
        *[(1, "twice", "en", "web", 5)] * 2,
        (2, "", None, None, 0),
    ]
    docs = input_df = table(
        spark, [(*row, *"abcde") for row in rows], f"{DOCUMENT_SCHEMA}, {extra_columns}"
    )
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, clean in cleaning_stages:
        docs = stage(clean(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes and collect_sorted(
            docs
        ) == collect_sorted(input_df)
    assert [row[:2] for row in collect_sorted(encode(spark, docs, data_dir))] == [
        (None, 0),
        (1, 1),
        (1, 1),
        (2, 0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus_dir(spark, tmp_path, [], {}, [])
        ).collect()
        == []
    )
