"""End-to-end tests that run the CLI commands as a user would."""

import pytest

from tests.support import assert_rows, collect_sorted_rows
from textlens.cli import main
from textlens.models.detectors import TrainedDetector
from textlens.sources.predictions import append_json_lines, read_predictions
from textlens.sources.tables import read_table, table_path
from textlens.sources.wide_csv import stage_csv


def test_workflow_from_csv_ingestion_to_stream_audit(spark, odd_dir, tmp_path, capsys):
    def get_paths(*names):
        return [str(tmp_path / name) for name in names]

    stage_csv(read_table(spark, odd_dir, "paper_abstracts"), *get_paths("raw"))
    append_json_lines(read_table(spark, odd_dir, "incoming_texts"), *get_paths("in"))
    (tmp_path / "stop.txt").write_text("the\nof\n")

    main(
        [
            "prepare",
            *get_paths("raw", "corpus"),
            "--stop-words",
            *get_paths("stop.txt"),
            "--min-tokens",
            "4",
        ]
    )
    main(["profile", *get_paths("corpus")])
    main(["train", *get_paths("corpus", "detector")])
    main(
        [
            "score",
            *get_paths("detector"),
            table_path(odd_dir, "incoming_texts"),
            *get_paths("scored"),
        ]
    )
    main(["stream", *get_paths("detector", "in", "out", "checkpoint"), "--drain"])
    main(["console", *get_paths("detector", "in", "console"), "--drain"])
    main(["audit", *get_paths("out")])

    rules = TrainedDetector.load(spark, *get_paths("detector")).rules
    assert (rules.stop_words, rules.min_tokens) == (("of", "the"), 4)
    streamed_df = read_predictions(spark, *get_paths("out")).select(
        "record_id", "p_generated"
    )
    assert_rows(
        streamed_df,
        collect_sorted_rows(
            spark.read.parquet(*get_paths("scored")), *streamed_df.columns
        ),
    )
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("unigram", "fit_seconds", "Batch 0", "labelled_acc")
    )


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    main(["query", "class_balance", odd_dir, "--output", f"{tmp_path}/result"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "label") == [
        (0,),
        (1,),
    ]
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", odd_dir])


def test_query_saves_state_to_requested_path(spark, odd_dir, tmp_path):
    main(["query", "prepare_feature_table", odd_dir, "--save-to", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "corpus",
        "features",
        "state",
    ]
    with pytest.raises(SystemExit, match="saves nothing"):
        main(["query", "class_balance", odd_dir, "--save-to", str(tmp_path)])
