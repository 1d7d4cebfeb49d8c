"""Detect attacks in network sessions with Spark and random forests.

A COLLECTION is a Parquet path or FORMAT@LOCATION, such as json@/data/sessions, csv@/data/export or
mongodb@network_sessions. Connectors take their settings from --option.
"""

import argparse
import inspect
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flowforest.errors import InputError
from flowforest.jobs.analysis import evaluate_predictions
from flowforest.jobs.end_to_end import run_end_to_end
from flowforest.jobs.loading import (
    ReviewedSessions,
    load_captures,
    merge_category_codes,
)
from flowforest.jobs.preparation import write_training_table
from flowforest.jobs.publishing import export_csv, publish_latest_run
from flowforest.jobs.scoring import (
    classify_captures,
    classify_unlabelled,
    classify_with_saved_model,
    score_with_saved_forest,
)
from flowforest.jobs.training import (
    Outputs,
    TrainingOptions,
    train_baseline_forest,
    train_detector,
    train_selected_forest,
)
from flowforest.models.detector import ForestSettings
from flowforest.models.node_tables import node_table
from flowforest.models.saved_forest import load_forest
from flowforest.operators.captures import accepted_sessions
from flowforest.operators.categories import CODE_SCHEMA
from flowforest.plans import (
    evaluation,
    exports,
    ingestion,
    preparation,
    profiling,
    saved_forest,
    streams,
    traffic,
    training,
)
from flowforest.session import build_session
from flowforest.sources.capture_files import read_capture_lines
from flowforest.sources.catalog import Field, catalog_fields, read_features_file
from flowforest.sources.collections import Collection, get_file_collection
from flowforest.sources.tables import stream_parquet
from flowforest.streaming.captures import CaptureFolderLoad
from flowforest.streaming.retraining import AdaptiveDetector

_MAX_DISPLAY_ROWS = 40


def _discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_plans(
    ingestion,
    preparation,
    training,
    saved_forest,
    evaluation,
    exports,
    profiling,
    traffic,
)
STREAMS = _discover_plans(streams)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    for name, value in vars(args).items():
        if isinstance(value, Collection) and not value.is_files:
            setattr(args, name, replace(value, options=dict(args.option)))
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        args.command(spark, args)
    except InputError as error:
        print(f"flowforest: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(
            f"flowforest: there is nothing at {error.getMessageParameters()['path']}",
            file=sys.stderr,
        )
        return 1
    return 0


def _extend_codes(spark: SparkSession, args: Namespace) -> None:
    """Assign category codes to new protocol and state names found in capture files."""
    sessions = accepted_sessions(
        read_capture_lines(spark, args.captures), _fields(spark, args)
    )
    _show_tables(
        {"new codes": merge_category_codes(sessions, args.codes).filter("is_new")}
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load capture files into a session collection and quarantine invalid lines."""
    codes = args.codes.read(spark, CODE_SCHEMA)
    loaded_df = load_captures(
        spark,
        args.captures,
        _fields(spark, args),
        codes,
        args.sessions,
        args.quarantine,
    )
    print(
        f"{loaded_df.count()} lines loaded, {args.quarantine.read(spark, 'reason string').count()} rejected"
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and load each new capture file exactly once, resuming after a restart."""
    job = CaptureFolderLoad(
        args.output,
        args.captures,
        _fields(spark, args),
        args.codes.read(spark, CODE_SCHEMA),
    )
    job.run(job.arrivals(spark), every=args.every)
    _show_tables({"lines": job.outcomes(spark).groupBy("outcome").count()})


def _apply_reviews(spark: SparkSession, args: Namespace) -> None:
    """Merge analysts' reviews into a stored copy of the session collection."""
    reviewed_sessions = ReviewedSessions(args.output)
    reviewed_sessions.create_if_missing(args.sessions.read(spark))
    reviewed_sessions.apply(args.reviews.read(spark))
    if args.export:
        args.export.replace(reviewed_sessions.as_collection(spark))
    _show_tables(
        {
            "sessions": reviewed_sessions.read(spark)
            .groupBy("label", "label_changed")
            .count()
        }
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned, deduplicated and weighted training table."""
    _show_tables(
        {
            "classes": write_training_table(args.sessions.read(spark), args.target)
            .groupBy("label", "weight")
            .count()
        }
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the weighted forest, retrain it on its top features, evaluate it and export its predictions."""
    if args.save_forest and args.categorical:
        raise InputError(
            "a node table can't hold categories; save the model with --model instead"
        )
    outputs = replace(_build_outputs(args), single_csv_file=args.single_file)
    result = train_selected_forest(
        args.sessions.read(spark), outputs, _build_training_options(args)
    )
    if args.save_forest:
        args.save_forest.replace(node_table(spark, result.detector))
    if args.model:
        result.detector.save(args.model)
    _show_tables(result.reports)


def _train_model(spark: SparkSession, args: Namespace) -> None:
    """Train the two-stage forest on all labelled sessions and save it for serving."""
    print(
        "features:",
        *train_detector(
            args.sessions.read(spark), args.model, _build_training_options(args)
        ).features,
    )


def _baseline(spark: SparkSession, args: Namespace) -> None:
    """Train an unweighted forest on all features, evaluate it and store its predictions."""
    _show_tables(
        train_baseline_forest(
            args.sessions.read(spark),
            _build_outputs(args),
            _build_training_options(args),
        ).reports
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline: load capture files, train, export and report."""
    fields = _fields(spark, args)
    codes = args.codes.read(spark, CODE_SCHEMA)
    _show_tables(
        {
            "classes": run_end_to_end(
                spark,
                args.captures,
                fields,
                codes,
                args.output,
                _build_training_options(args),
            )
        }
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write the metrics and confusion matrix for a predictions collection or its CSV export."""
    _show_tables(evaluate_predictions(spark, args.predictions, args.output))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write a saved forest's predictions for all scorable sessions."""
    score_with_saved_forest(
        args.sessions.read(spark), args.forest.read(spark), args.target, args.output
    )
    _show_tables({"coverage": get_file_collection(args.output, "coverage").read(spark)})


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Train on all labelled sessions, save the model, and classify the unlabelled ones."""
    predictions = classify_unlabelled(
        args.sessions.read(spark),
        args.model,
        args.target,
        _build_training_options(args),
    )
    _show_tables({"verdicts": predictions.groupBy("prediction").count()})


def _apply_model(spark: SparkSession, args: Namespace) -> None:
    """Classify sessions with a saved model, without training."""
    predictions = classify_with_saved_model(
        args.sessions.read(spark), args.model, args.target
    )
    _show_tables({"verdicts": predictions.groupBy("prediction").count()})


def _classify_captures(spark: SparkSession, args: Namespace) -> None:
    """Classify the lines of capture files with a saved model, without training."""
    lines = read_capture_lines(spark, args.captures)
    codes = args.codes.read(spark, CODE_SCHEMA)
    predictions = classify_captures(
        lines, _fields(spark, args), codes, args.model, args.target
    )
    _show_tables(
        {"verdicts": predictions.groupBy("prediction", "unseen_category").count()}
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Score sessions streamed from a Parquet folder, and retrain when incoming reviews show an increase in errors."""
    job = AdaptiveDetector(args.output, load_forest(args.forest.read(spark)))
    job.run(
        *(
            stream_parquet(spark, source.location)
            for source in (args.sessions, args.reviews)
        ),
        every=args.every,
    )
    _show_tables(
        {
            "history": job.history.read(spark)
            .drop("standing")
            .orderBy("batch_no", ascending=False)
        }
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with the predictions from the latest run."""
    published_df = publish_latest_run(
        args.predictions.read(spark), args.runs.read(spark), args.target
    )
    print(f"{published_df.count()} predictions published")


def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export predictions as CSV with a header and comma-joined arrays."""
    export_csv(args.predictions.read(spark), args.output, args.single_file)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, optionally store the result, and show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    _show_tables({args.name: args.target.store(result) if args.target else result})


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job over the files that arrive in a data folder."""
    _show_tables(
        {
            args.name: STREAMS[args.name](
                spark, args.data, streams.Run(args.output, args.every)
            )
        }
    )


def _fields(spark: SparkSession, args: Namespace) -> list[Field]:
    return catalog_fields(read_features_file(spark, args.features))


def _build_outputs(args: Namespace) -> Outputs:
    outputs = Outputs.under(args.output)
    return replace(
        outputs, predictions=args.target or outputs.predictions, with_ids=args.with_ids
    )


def _build_training_options(args: Namespace) -> TrainingOptions:
    options = TrainingOptions(
        categorical=args.categorical,
        ignored=args.ignore,
        forest=ForestSettings(trees=args.trees, depth=args.depth),
        top_features=args.top_features,
        partitions=args.partitions,
    )
    return (
        replace(options, test_share=args.test_share, split_seed=args.seed)
        if "test_share" in args
        else options
    )


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _collection(text: str) -> Collection:
    match = re.fullmatch(r"([\w.]+)@(.+)", text)
    return Collection(match[2], match[1]) if match else Collection(text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} isn't of the form NAME=VALUE")
    return name, value


def _collection_flag(help_text: str) -> dict:
    return {"type": _collection, "metavar": "COLLECTION", "help": help_text}


def _number_flag(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "metavar": "N",
        "help": f"{help_text} (default {default})",
    }


def _settings_flag(help_text: str) -> dict:
    return {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


_FLAGS = {
    "captures": {"metavar": "FOLDER", "help": "headerless CSV capture files"},
    "features": {"metavar": "FILE", "help": "the features file, as CSV or Parquet"},
    "data": {
        "metavar": "FOLDER",
        "help": "one Parquet file or folder TABLE.parquet per table",
    },
    "output": {"metavar": "FOLDER", "help": "where the job keeps its tables"},
    "model": {"metavar": "FOLDER", "help": "where the model is saved"},
    "codes": _collection_flag("the codes of protocol and state names"),
    "sessions": _collection_flag("the sessions"),
    "quarantine": _collection_flag("replaced by the rejected lines"),
    "reviews": _collection_flag("the analysts' reviews"),
    "predictions": _collection_flag("the stored predictions"),
    "runs": _collection_flag("the runs behind the predictions"),
    "forest": _collection_flag("the node table of a forest"),
    "target": _collection_flag("replaced by the result"),
    "export": _collection_flag(
        "replaced by the sessions with their current labels, ready for training"
    ),
    "save-forest": _collection_flag("replaced by the node table of the trained forest"),
    "trees": _number_flag(ForestSettings.trees, "trees per forest"),
    "depth": _number_flag(
        ForestSettings.depth, "splits between root and leaf, at most"
    ),
    "top-features": _number_flag(
        TrainingOptions.top_features, "features that the second forest keeps"
    ),
    "test-share": _number_flag(
        TrainingOptions.test_share, "share of the sessions held out"
    ),
    "seed": _number_flag(TrainingOptions.split_seed, "seed of the split"),
    "partitions": {
        "type": int,
        "metavar": "N",
        "help": "partitions to train on (default: grows with the input)",
    },
    "categorical": {
        "nargs": "+",
        "default": (),
        "metavar": "FEATURE",
        "help": "features that may hold names",
    },
    "ignore": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "columns to drop before cleaning",
    },
    "single-file": {"action": "store_true", "help": "write the CSV export as one file"},
    "with-ids": {
        "action": "store_true",
        "help": "export each prediction's session_id too",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every e.g. '1 minute'",
    },
    "master": {
        "metavar": "URL",
        "help": "the Spark master, unless spark-submit sets it",
    },
    "conf": _settings_flag("a Spark setting"),
    "option": _settings_flag("a connector option"),
}

_MODEL_FLAGS = "trees depth top-features partitions categorical ignore"
_TRAINING_FLAGS = f"{_MODEL_FLAGS} test-share seed"

# Command name -> (handler, required flags, optional flags).
_COMMANDS = {
    "extend-codes": (_extend_codes, "captures features codes", ""),
    "load": (_load, "captures features codes sessions quarantine", ""),
    "watch": (_watch, "captures features codes output", "every"),
    "apply-reviews": (_apply_reviews, "sessions reviews output", "export"),
    "prepare": (_prepare, "sessions target", ""),
    "train": (
        _train,
        "sessions output",
        f"target model save-forest single-file with-ids {_TRAINING_FLAGS}",
    ),
    "baseline": (_baseline, "sessions output", f"target with-ids {_TRAINING_FLAGS}"),
    "run": (_run, "captures features codes output", _TRAINING_FLAGS),
    "evaluate": (_evaluate, "predictions output", ""),
    "score": (_score, "sessions forest target output", ""),
    "classify": (_classify, "sessions model target", _MODEL_FLAGS),
    "train-model": (_train_model, "sessions model", _MODEL_FLAGS),
    "apply-model": (_apply_model, "sessions model target", ""),
    "classify-captures": (
        _classify_captures,
        "captures features codes model target",
        "",
    ),
    "detect": (_detect, "sessions reviews forest output", "every"),
    "publish": (_publish, "predictions runs target", ""),
    "export-csv": (_export_csv, "predictions output", "single-file"),
    "query": (_query, "data", "target"),
    "stream": (_stream, "data output", "every"),
}


def _build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="flowforest", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (func, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(command=func)
        for flag in f"{required} {optional} master conf option".split():
            subparser.add_argument(
                f"--{flag}", required=flag in required.split(), **_FLAGS[flag]
            )
    for name, plans in {"query": QUERIES, "stream": STREAMS}.items():
        subparser = subparsers.choices[name]
        subparser.add_argument(
            "name", choices=plans, metavar="NAME", help="one of the names below"
        )
        subparser.epilog = "\n".join(
            f"{name}\n    {plan.__doc__}" for name, plan in plans.items()
        )
    return parser
