import gc
import hashlib

import pytest

import corpus_pipeline
from cartlake.llm import queries
from cartlake.llm.bpe import decode
from tests.llm import brute_force
from tests.llm.corpus import BENCHMARK_SCHEMA, documents, generate_text
from tests.support import make_df, rows
from tests.test_executor_loss import simulate_executor_loss


def write_corpus(spark, data_dir, texts):
    docs_df = documents(spark, texts).selectExpr(
        "*", "false AS kept", "true AS contaminated"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(0, generate_text(100, 30))]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path, tokenizer):
    texts = [f"{generate_text(n)}\nAll rights reserved." for n in range(5)]
    texts += [
        generate_text(5, 60, 30),
        generate_text(5, 60, 30),
        generate_text(0) + " again",
    ]
    texts += [f"{generate_text(8)} {generate_text(100, 30)}"]
    texts += [
        None,
        "",
        "spam " * 50,
        generate_text(12, 30_000, 20),
        (1, texts[1]),
        (None, generate_text(13)),
    ]
    tokenized_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert tokenized_df.columns == [
        *corpus_pipeline.COLUMNS,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert tokenized_df.filter("NOT round_trips").isEmpty()
    expected = [
        (None, generate_text(13)),
        *((n, generate_text(n)) for n in range(5)),
        (5, texts[5]),
        (12, texts[12]),
    ]
    actual = rows(decode(tokenized_df, tokenizer), "doc_id", "decoded", "n_chars")
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected]


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip((stage for _, stage in corpus_pipeline.STAGES), (2, 5, 4, 5, 5))),
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [None, "", (None, None), (7, generate_text(0)), (7, generate_text(0))],
    )
    result_df = stage(spark, queries.read_table(spark, data_dir), data_dir)
    assert (
        result_df.columns[:5] == corpus_pipeline.COLUMNS
        and len(result_df.collect()) == kept
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_reports_can_be_recomputed_after_losing_all_executors(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    doc_ids, texts = zip(*rows(queries.read_table(spark, data_dir), "doc_id", "text"))
    deduplicated = map(
        brute_force.without_spans, texts, brute_force.find_repeated_spans(texts, 200)
    )
    expected = {
        queries.repeated_substring_report: [
            hashlib.sha256(data).hexdigest() for data in deduplicated
        ],
        queries.near_duplicate_components: [
            doc_ids[n] for n in brute_force.find_connected_components(texts)
        ],
    }
    for query, expected_values in expected.items():
        report_df = query(spark, data_dir)
        for _ in range(2):
            gc.collect()
            simulate_executor_loss(spark)
            assert [row[-1] for row in sorted(report_df.collect())] == expected_values
