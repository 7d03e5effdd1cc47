"""Command-line interface. Run ``python -m counterweight <command> --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from counterweight import lifestyle, queries
from counterweight.config import load_config
from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.learning.search import PRESETS
from counterweight.operators import runs
from counterweight.operators.predictions import select_ground_truth
from counterweight.plans import (
    ensemble,
    exploration,
    ingestion,
    prediction,
    second_opinions,
    single_model,
    stacking,
)
from counterweight.runtime import session_builder
from counterweight.sources import inputs
from counterweight.sources.inputs import InputTable, get_record_tables
from counterweight.sources.tables import overwrite_table
from counterweight.spec import TableSpec
from counterweight.streaming import deliveries, probabilities, scoring
from counterweight.streaming.control import StreamRun, read_parquet_stream

log = logging.getLogger(__name__)

EXIT_BAD_INPUT = 2

Command = Callable[[SparkSession, Namespace], int | None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: dict[Command, tuple[Option, ...]] = {}


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


DATA_DIR_OPTION = option("--data-dir", "folder of the input tables", required=True)
OUTPUT_DIR_OPTION = option("--output-dir", "folder for the results", required=True)
TABLE_OPTION = option(
    "--table", "config file describing other columns than the lifestyle records'"
)
FOLDS_OPTION = option("--n-folds", "number of stratified folds", type=int, default=5)
SEED_OPTION = option(
    "--seed", "seed of all random choices", type=int, default=DEFAULT_SEED
)
TREES_OPTION = option(
    "--trees", "number of trees of every forest and booster", type=int
)
MAX_ROWS_OPTION = option(
    "--max-train-rows", "fit on a stratified sample, but predict all rows", type=int
)


@command(
    DATA_DIR_OPTION,
    TABLE_OPTION,
    option("--output", "path of the JSON file", required=True),
)
def stats(spark: SparkSession, args: Namespace) -> None:
    """Write size, missing-value and label statistics for the record tables as JSON."""
    spec = _load_table_spec(args)
    tables = {
        name: table.read_if_present(spark, args.data_dir)
        for name, table in get_record_tables(spec).items()
    }
    exploration.write_table_statistics(tables, spec, args.output).show()


@command(DATA_DIR_OPTION, OUTPUT_DIR_OPTION, TABLE_OPTION)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Write an exploratory data profile of the labelled records."""
    train_df, score_df, spec = _read_train_and_score(spark, args)
    exploration.write_profile(train_df, score_df, spec, args.output_dir).show(
        len(spec.features), False
    )


@command(
    option("--config", "config file with the sections paths, run and learners"),
    option("--data-dir", "folder of the input tables, instead of the config's"),
    option("--output-dir", "folder for the results, instead of the config's"),
    option(
        "--n-folds", "number of stratified folds, instead of the config's", type=int
    ),
    option("--skip", "name of a learner to leave out", action="append", default=[]),
    TREES_OPTION,
    MAX_ROWS_OPTION,
    TABLE_OPTION,
)
def train_ensemble(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate and blend learners, tune thresholds and write a submission. Resumable."""
    config = load_config(args.config) if args.config else {}
    for name in ("data_dir", "output_dir"):
        setattr(args, name, getattr(args, name) or config.get("paths", {}).get(name))
        if getattr(args, name) is None:
            raise ValueError(
                f"Give {name} in the config's paths section or as an option"
            )
    settings = ensemble.EnsembleSettings.from_config(config)
    settings = settings.overridden(
        args.n_folds, args.trees, args.skip, args.max_train_rows
    )
    weight_draws_df = inputs.WEIGHT_DRAWS.read_if_present(spark, args.data_dir)
    result = ensemble.run_ensemble(
        *_read_train_and_score(spark, args), args.output_dir, settings, weight_draws_df
    )
    _print_json(result.fit.summary())


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option("--meta", "name of the meta-learner", default="model_weight"),
    option("--meta-settings", "its settings, as a JSON object", type=json.loads),
    FOLDS_OPTION,
    TREES_OPTION,
    MAX_ROWS_OPTION,
    SEED_OPTION,
    TABLE_OPTION,
)
def train_stack(spark: SparkSession, args: Namespace) -> None:
    """Train and save a stack of four base learners and a meta-learner, and write a submission."""
    result = stacking.run_stack(
        *_read_train_and_score(spark, args),
        args.output_dir,
        {
            name: learner.with_trees(args.trees)
            for name, learner in stacking.STACK_LEARNERS.items()
        },
        args.meta,
        args.n_folds,
        args.seed,
        inputs.WEIGHT_DRAWS.read_if_present(spark, args.data_dir),
        args.max_train_rows,
        args.meta_settings,
    )
    _print_json(result.metrics)


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    FOLDS_OPTION,
    TREES_OPTION,
    SEED_OPTION,
    TABLE_OPTION,
)
def train_baseline(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate one booster, write a submission, and save a model refitted on all records."""
    learner = single_model.BASELINE_LEARNER.with_trees(args.trees)
    result = single_model.run_baseline(
        *_read_train_and_score(spark, args),
        args.output_dir,
        learner,
        args.n_folds,
        args.seed,
    )
    _print_json(result.metrics)


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option(
        "--validation-fraction",
        "share of the records held out",
        type=float,
        default=0.2,
    ),
    option(
        "--model-name",
        "folder name of the model",
        default=single_model.DEFAULT_MODEL_NAME,
    ),
    option(
        "--latest-metrics",
        "path of the latest-metrics record, if runs are to share one",
    ),
    TREES_OPTION,
    TABLE_OPTION,
)
def train_holdout(spark: SparkSession, args: Namespace) -> None:
    """Train one booster on the records with the smallest keys, and evaluate it on the rest."""
    metrics = single_model.run_holdout(
        *_read_labelled_records(spark, args),
        args.output_dir,
        args.validation_fraction,
        args.model_name,
        single_model.BASELINE_LEARNER.with_trees(args.trees),
        latest_metrics_path=args.latest_metrics,
    )
    _print_json(metrics)


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option("--sample-size", "number of records to train on", type=int, default=15_000),
    SEED_OPTION,
    TABLE_OPTION,
)
def train_subsample(spark: SparkSession, args: Namespace) -> None:
    """Train on a stratified sample and write a submission."""
    result = second_opinions.run_subsample(
        *_read_train_and_score(spark, args),
        args.output_dir,
        args.sample_size,
        seed=args.seed,
    )
    _print_json(result.metrics)


@command(
    option("--input", "Parquet or CSV table of the records to label", required=True),
    OUTPUT_DIR_OPTION,
    option("--model", "folder of a saved model or stack"),
    option(
        "--run-dir", "run whose model is used if --model is not given or holds none"
    ),
    TABLE_OPTION,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Run batch prediction with a saved model or stack and write a submission."""
    records_df = get_record_tables(_load_table_spec(args))["score"].read_path(
        spark, args.input
    )
    prediction.run_batch_prediction(
        records_df, args.model, args.output_dir, args.run_dir
    )


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option(
        "--models",
        "models to blend",
        nargs="+",
        default=lifestyle.RELEASED_BLEND.models,
    ),
    TABLE_OPTION,
)
def blend(spark: SparkSession, args: Namespace) -> None:
    """Fit blend weights and thresholds on stored probabilities and write a submission."""
    result = ensemble.run_stored_blend(
        inputs.OOF_PROBS.read(spark, args.data_dir),
        inputs.SCORE_PROBS.read_if_present(spark, args.data_dir),
        args.models,
        *_read_train_and_score(spark, args),
        inputs.WEIGHT_DRAWS.read(spark, args.data_dir),
        args.output_dir,
    )
    _print_json(result.fit.summary())


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option("--sample-size", "number of records to draw", type=int, default=8_000),
    option("--n-folds", "number of stratified folds", type=int, default=3),
    SEED_OPTION,
    TABLE_OPTION,
)
def sample_bar(spark: SparkSession, args: Namespace) -> None:
    """Benchmark a forest on a sample. The release gate reads its score from <run>/foundation."""
    benchmark = second_opinions.run_subsample_benchmark(
        *_read_labelled_records(spark, args),
        args.output_dir,
        args.sample_size,
        args.n_folds,
        seed=args.seed,
    )
    _print_json(benchmark.metrics)


@command(
    DATA_DIR_OPTION,
    OUTPUT_DIR_OPTION,
    option("--time-limit", "seconds of search per fold", type=float, default=600),
    option("--preset", "which learners to try", choices=PRESETS, default="medium"),
    option("--sample-size", "search within a stratified sample of this size", type=int),
    MAX_ROWS_OPTION,
    FOLDS_OPTION,
    SEED_OPTION,
    TABLE_OPTION,
)
def search_bar(spark: SparkSession, args: Namespace) -> None:
    """Benchmark an AutoML model search. The release gate reads its score from <run>/automl."""
    benchmark = second_opinions.run_search_benchmark(
        *_read_train_and_score(spark, args),
        args.output_dir,
        args.n_folds,
        args.time_limit,
        args.preset,
        args.sample_size,
        args.seed,
        args.max_train_rows or second_opinions.MAX_SEARCH_ROWS,
    )
    _print_json(benchmark.metrics)


@command(
    option("--run-dir", "one run's folder, holding ensemble, automl and foundation"),
    option("--runs-dir", "folder of numbered run folders"),
    option("--data-dir", "folder of a run_files table"),
    option("--run-id", "the one run to check among many", type=int),
    option(
        "--soft-floor", "score below which to flag", type=float, default=runs.SOFT_FLOOR
    ),
    option(
        "--require-automl", "fail a run that lacks the automl bar", action="store_true"
    ),
)
def gate(spark: SparkSession, args: Namespace) -> int | None:
    """Check blend scores against benchmarks. For a single run, exit 1 if below, 2 if unscored."""
    run_files_df = _read_run_files(spark, args)
    verdicts_df = runs.evaluate_release_gate(run_files_df, args.soft_floor)
    if args.run_dir is None and args.run_id is None:
        verdicts_df.orderBy(desc("run_id")).show()
        return None
    runs.build_leaderboard(run_files_df).show(truncate=False)
    for row in runs.malformed_files(run_files_df).toLocalIterator():
        log.warning("%s is malformed and gives no score", row.file_path)
    verdict = verdicts_df.first()
    if verdict is None:
        raise FileNotFoundError("The run has written no JSON files")
    _print_json(verdict.asDict())
    return verdict.strict_exit_code if args.require_automl else verdict.exit_code


@command(DATA_DIR_OPTION, OUTPUT_DIR_OPTION, TABLE_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new raw lines into a typed table and quarantine the invalid ones."""
    lines_df = inputs.INTAKE_LINES.read(spark, args.data_dir)
    _print_json(
        {
            "n_records": ingestion.ingest_lines(
                lines_df, _load_table_spec(args), args.output_dir
            ).count()
        }
    )


@command(DATA_DIR_OPTION, OUTPUT_DIR_OPTION, TABLE_OPTION)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming records into a stored copy of the labelled table."""
    train_df, spec = _read_labelled_records(spark, args)
    lines_df = inputs.INTAKE_LINES.read(spark, args.data_dir)
    merged_df = ingestion.merge_deliveries(train_df, lines_df, spec, args.output_dir)
    merged_df.groupBy("merge_action").count().show()


@command(
    option(
        "job",
        "what to keep up to date",
        choices=(
            "upsert",
            "daily-profile",
            "features",
            "scores",
            "scoreboard",
            "blend",
        ),
    ),
    option("--input", "folder in which Parquet files arrive", required=True),
    OUTPUT_DIR_OPTION,
    option("--every", "keep running at this interval, such as '1 minute'"),
    option("--data-dir", "folder of the labelled table, for features and scoreboard"),
    option("--model", "folder of a saved model or stack, for scores"),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the lifestyle tables, resuming from its last checkpoint."""
    spec = lifestyle.RECORDS_SPEC
    run_config = StreamRun(args.output_dir, args.every)

    def read_stream(table: InputTable) -> DataFrame:
        return read_parquet_stream(spark, args.input, table.schema)

    def read_train() -> DataFrame:
        if args.data_dir is None:
            raise ValueError(f"The {args.job} stream needs --data-dir")
        return lifestyle.TRAIN_ROWS.read(spark, args.data_dir)

    match args.job:
        case "upsert":
            stream_query = deliveries.start_upsert(
                read_stream(inputs.INTAKE_LINES), spec, run_config
            )
        case "daily-profile":
            lines_df = read_stream(inputs.INTAKE_LINES)
            monitored_features = lifestyle.RULE_FEATURE_NAMES
            stream_query = deliveries.start_daily_profile(
                lines_df, spec, monitored_features, run_config
            )
        case "features":
            records_df = read_stream(lifestyle.SCORE_ROWS)
            stream_query = scoring.start_feature_matrix(
                records_df, read_train(), spec, run_config
            )
        case "scores":
            model = prediction.load_saved_model(spark, args.model)
            stream_query = scoring.start_scoring(
                read_stream(lifestyle.SCORE_ROWS), model, run_config
            )
        case "scoreboard":
            oof_df = read_stream(inputs.OOF_PROBS)
            ground_truth_df = select_ground_truth(read_train(), spec)
            stream_query = probabilities.start_scoreboard(
                oof_df, ground_truth_df, spec.classes, run_config
            )
        case _:
            score_probs_df = read_stream(inputs.SCORE_PROBS)
            stream_query = probabilities.start_blending(
                score_probs_df, lifestyle.RELEASED_BLEND, spec, run_config
            )
    stream_query.awaitTermination()


@command(
    option("name", "the job to run; without it, all jobs are listed", nargs="?"),
    option("--data-dir", "folder of the input tables"),
    option("--output-dir", "store the whole result here as Parquet"),
    option("--show", "number of rows to preview", type=int, default=20),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the lifestyle tables."""
    jobs = discover_queries()
    if args.name is None:
        print("\n".join(f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()))
        return
    if args.name not in jobs or args.data_dir is None:
        raise ValueError(
            "Give --data-dir and one of the names that 'query' alone lists"
        )
    result_df = jobs[args.name](spark, args.data_dir)
    (
        overwrite_table(result_df, args.output_dir) if args.output_dir else result_df
    ).show(args.show, 40)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [
        importlib.import_module(m.name)
        for m in module_infos
        if not m.name.endswith("_sql")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="counterweight")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("counterweight").setLevel(logging.INFO)
    try:
        return args.run(session_builder().getOrCreate(), args) or 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT


def _load_table_spec(args: Namespace) -> TableSpec:
    return (
        TableSpec.from_dict(load_config(args.table))
        if args.table
        else lifestyle.RECORDS_SPEC
    )


def _read_labelled_records(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, TableSpec]:
    spec = _load_table_spec(args)
    return get_record_tables(spec)["train"].read(spark, args.data_dir), spec


def _read_train_and_score(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, TableSpec]:
    train_df, spec = _read_labelled_records(spark, args)
    return train_df, get_record_tables(spec)["score"].read(spark, args.data_dir), spec


def _read_run_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if (
        sum(path is not None for path in (args.run_dir, args.runs_dir, args.data_dir))
        != 1
    ):
        raise ValueError("Give exactly one of --run-dir, --runs-dir and --data-dir")
    if args.run_dir is not None:
        return inputs.read_run_folder(spark, args.run_dir)
    if args.runs_dir is not None:
        run_files_df = inputs.read_run_folders(spark, args.runs_dir)
    else:
        run_files_df = inputs.RUN_FILES.read(spark, args.data_dir)
    return (
        run_files_df
        if args.run_id is None
        else run_files_df.filter(col("run_id") == args.run_id)
    )


def _print_json(payload: dict[str, Any]) -> None:
    print(json.dumps(payload, indent=2))
