"""Prepare corpora, train detectors of machine-generated text, and score tables and streams."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from textlens.jobs.end_to_end import DeploymentPaths, run_flow
from textlens.jobs.prepare import PrepareConfig, RawLayout, prepare
from textlens.jobs.streams import (
    FOLDER_SCHEDULE,
    FolderStreamConfig,
    MessageStreamConfig,
    audit_output,
    score_folder_to_console,
    score_folder,
    score_messages,
)
from textlens.jobs.train import train_and_select_best
from textlens.models.detectors import TrainedDetector
from textlens.models.training_data import TrainingData
from textlens.operators.evaluation import METRICS
from textlens.operators.profile import corpus_report
from textlens.operators.sampling import split_papers
from textlens.queries import catalog
from textlens.rules import ALEF_FOLDS, BARE_HAMZA_FOLDS, TextRules
from textlens.session import build_session
from textlens.sources.corpus import read_corpus, read_corpus_rules
from textlens.sources.tables import MAX_STOP_WORDS, collect_stop_words
from textlens.stop_words import ARABIC_STOP_WORDS
from textlens.streaming.brokers import MESSAGES_PER_TRIGGER, KafkaBroker
from textlens.streaming.runner import AVAILABLE_NOW, TriggerConfig
from textlens.streaming.sources import FILES_PER_TRIGGER

MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_rules(spark: SparkSession, args: Namespace) -> TextRules:
    stop_words = ARABIC_STOP_WORDS
    if args.stop_words:
        stop_words = collect_stop_words(
            spark.read.text(args.stop_words), args.max_stop_words
        )
    rules = TextRules(
        stop_words,
        args.min_tokens,
        folds=BARE_HAMZA_FOLDS if args.bare_hamza else ALEF_FOLDS,
        extra_letters=args.extra_letters,
        token_pattern=args.token_pattern,
    )
    return rules.with_folded_stop_words() if args.fold_stop_words else rules


def _build_schedule(args: Namespace) -> TriggerConfig:
    return (
        AVAILABLE_NOW
        if args.drain
        else TriggerConfig(args.trigger_seconds, args.time_limit or None)
    )


def _handle_prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn raw wide CSV into a stored, clean, labelled corpus."""
    layout = RawLayout(args.layout)
    prepare(
        spark, PrepareConfig(args.raw, args.corpus, layout, _build_rules(spark, args))
    )


def _handle_profile(spark: SparkSession, args: Namespace) -> None:
    """Report a stored corpus's balance, writers, richness, top words and top word pairs."""
    _show(corpus_report(read_corpus(spark, args.corpus)))


def _handle_train(spark: SparkSession, args: Namespace) -> None:
    """Train all classifiers on a stored corpus, split by paper, and save the best."""
    corpus = split_papers(read_corpus(spark, args.corpus))
    rules = read_corpus_rules(spark, args.corpus)
    data = TrainingData.build(corpus, rules, max_train_rows=args.max_train_rows)
    report = train_and_select_best(
        data, args.detector, args.metric, args.allow_constant
    )
    _show(report.timed_summary(spark))


def _handle_adopt(spark: SparkSession, args: Namespace) -> None:
    """Save a plain MLlib feature pipeline and classifier as a detector."""
    detector = TrainedDetector.from_mllib(
        spark, args.pipeline, args.model, _build_rules(spark, args)
    )
    detector.save(spark, args.detector)


def _handle_score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table with a `text` column into a new Parquet table."""
    texts = spark.read.parquet(args.input)
    scored = TrainedDetector.load(spark, args.detector).score(texts)
    columns = dict.fromkeys([*texts.columns, "p_generated", "prediction"])
    scored.select(*columns).write.parquet(args.output)


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    """Score the JSON records that reach a folder, appending predictions to another."""
    config = FolderStreamConfig(
        args.input,
        args.output,
        args.checkpoint,
        _build_schedule(args),
        args.files_per_trigger,
    )
    score_folder(spark, TrainedDetector.load(spark, args.detector), config)


def _handle_console(spark: SparkSession, args: Namespace) -> None:
    """Score the JSON records that reach a folder, printing the head of each batch."""
    detector = TrainedDetector.load(spark, args.detector)
    score_folder_to_console(
        spark, detector, args.input, args.checkpoint, _build_schedule(args)
    )


def _handle_kafka(spark: SparkSession, args: Namespace) -> None:
    """Score the messages of comma-separated Kafka topics, publishing predictions to another."""
    broker = KafkaBroker(
        args.servers, args.offsets, args.batch_size or None, dict(args.option)
    )
    config = MessageStreamConfig(
        args.topics, args.output_topic, args.checkpoint, _build_schedule(args)
    )
    score_messages(spark, TrainedDetector.load(spark, args.detector), broker, config)


def _handle_audit(spark: SparkSession, args: Namespace) -> None:
    """Report the accuracy of everything that a scoring stream wrote."""
    _show(audit_output(spark, args.predictions).summary)


def _handle_run(spark: SparkSession, args: Namespace) -> None:
    """Train from a wide Parquet table and score the JSON records in BASE/incoming."""
    wide_df = spark.read.parquet(args.wide)
    paths = DeploymentPaths.under(args.base)
    rules = _build_rules(spark, args)
    schedule = _build_schedule(args) if args.time_limit else AVAILABLE_NOW
    report = run_flow(
        wide_df, paths, rules, schedule, args.files_per_trigger, args.allow_constant
    )
    _show(report.training.timed_summary(spark))


def _handle_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query = catalog()[args.name]
    options = {"save_to": args.save_to} if args.save_to else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} saves nothing, so it takes no --save-to")
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _add_rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words", help="one word per line; replaces the built-in list"
    )
    parser.add_argument(
        "--fold-stop-words", action="store_true", help="normalize the list too"
    )
    parser.add_argument("--min-tokens", type=int, default=TextRules.min_tokens)
    parser.add_argument(
        "--extra-letters", default="", help="further letters to keep in texts"
    )
    parser.add_argument(
        "--bare-hamza", action="store_true", help="fold to hamza, not to alef"
    )
    parser.add_argument("--token-pattern", help="a Java regular expression for tokens")
    parser.add_argument("--max-stop-words", type=int, default=MAX_STOP_WORDS)


def _add_schedule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trigger-seconds", type=float, default=TriggerConfig.trigger_seconds
    )
    parser.add_argument("--time-limit", type=float, help="seconds; 0 for none")
    parser.add_argument(
        "--drain", action="store_true", help="handle all waiting input, then stop"
    )


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets `handler` to the function that runs it."""
    parser = ArgumentParser(prog="textlens", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    prepare_parser = add_command("prepare", _handle_prepare, "raw", "corpus")
    prepare_parser.add_argument(
        "--layout", choices=[layout.value for layout in RawLayout], default="files"
    )
    add_command("profile", _handle_profile, "corpus")
    train_parser = add_command("train", _handle_train, "corpus", "detector")
    train_parser.add_argument("--metric", choices=METRICS, default="f1")
    train_parser.add_argument(
        "--max-train-rows", type=int, help="grow the forest on about so many"
    )
    adopt_parser = add_command("adopt", _handle_adopt, "pipeline", "model", "detector")
    add_command("score", _handle_score, "detector", "input", "output")
    stream_parser = add_command(
        "stream", _handle_stream, "detector", "input", "output", "checkpoint"
    )
    console_parser = add_command(
        "console", _handle_console, "detector", "input", "checkpoint"
    )
    kafka_parser = add_command(
        "kafka",
        _handle_kafka,
        "detector",
        "servers",
        "topics",
        "output_topic",
        "checkpoint",
    )
    kafka_parser.add_argument(
        "--offsets", choices=["latest", "earliest"], default="latest"
    )
    kafka_parser.add_argument(
        "--batch-size", type=int, default=MESSAGES_PER_TRIGGER, help="0 for any"
    )
    kafka_parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("audit", _handle_audit, "predictions")
    run_parser = add_command("run", _handle_run, "wide", "base")
    query_parser = add_command("query", _handle_query)
    query_parser.add_argument(
        "name", choices=list(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet table"
    )
    query_parser.add_argument(
        "--save-to", help="keep the corpus, features or detector in this folder"
    )

    for subparser in (prepare_parser, adopt_parser, run_parser):
        _add_rule_options(subparser)
    for subparser in (stream_parser, console_parser, kafka_parser, run_parser):
        _add_schedule_options(subparser)
    stream_parser.set_defaults(time_limit=FOLDER_SCHEDULE.time_limit_seconds)
    for subparser in (stream_parser, run_parser):
        subparser.add_argument(
            "--files-per-trigger", type=int, default=FILES_PER_TRIGGER
        )
    for subparser in (train_parser, run_parser):
        subparser.add_argument(
            "--allow-constant", action="store_true", help="deploy a one-label fit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand, logging its counts and metrics."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("textlens").setLevel(logging.INFO)
    args.handler(build_session(), args)
