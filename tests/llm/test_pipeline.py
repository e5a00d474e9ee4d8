"""End-to-end pipeline tests on synthetic documents that each stage should drop or trim."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.brute_force import sha256
from tests.llm.corpora import to_multiset, documents, edge_case_rows, generate_text
from textlens.llm.bpe import decode
from textlens.llm.queries import load_tokenizer
from textlens.sources.small import create_local_dataframe

FOOTER = generate_text("footer", 8)
QUESTION = generate_text("question", 12)


def run_pipeline_on_rows(spark, data_dir, rows):
    columns = {
        "lang": lit("xx"),
        "source": lit(None).cast("string"),
        "n_chars": lit(2**40),
    }
    documents(spark, rows).withColumns(columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = create_local_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(data_dir))
    return result.withColumn(
        "text", decode("token_ids", load_tokenizer()).cast("string")
    ).collect()


def test_pipeline_applies_all_stages_and_handles_edge_cases(spark, tmp_path):
    input_rows = [
        (1, f"{generate_text(1, 80)}\n{FOOTER}"),
        (2, "2024-01-01 12:00"),
        (3, f"{generate_text(3, 80)}\n{FOOTER.title()}!"),
        (4, generate_text(3, 80).replace(" ", "\n", 1).replace(" s", "\ns")),
        (5, f"{generate_text(5, 80)} {QUESTION}"),
    ]
    rows = run_pipeline_on_rows(spark, tmp_path, input_rows + edge_case_rows())
    assert all(row.decoded_sha256 == sha256(row.text) for row in rows)
    texts = to_multiset((row.doc_id, row.text) for row in rows)
    assert {doc for doc in texts if doc[0] in range(9)} == {
        input_rows[0],
        (3, generate_text(3, 80)),
    }
    assert set(texts.values()) == {1} and all(text.strip() for _, text in texts)
    assert {
        (None, generate_text("no id", 70)),
        (9_004, generate_text("twice", 60)),
        edge_case_rows()[-1],
    } <= set(texts)


def test_language_filter_drops_foreign_and_garbled_text_despite_label(spark):
    clean = [
        *(generate_text(seed, 80) for seed in range(40)),
        generate_text("short", 2),
    ]
    # The outliers are synthetic. The reversed text compresses to under 8 bits per byte.
    foreign = "совсем другой язык, которого здесь никто не знает " * 5
    garbled = generate_text("garbled", 60, list("qxzwjy"))
    outliers = [*[foreign] * 6, garbled, generate_text("turned", 80)[::-1]]
    columns = {"lang": lit("xx"), "source": lit("test"), "n_chars": length("text")}
    docs = documents(spark, enumerate(clean + outliers)).withColumns(columns)
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert to_multiset(row.text for row in filtered_df.collect()) == to_multiset(clean)


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
