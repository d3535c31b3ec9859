"""Command-line interface for the jobs. Cluster configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from textvane.errors import InputError, SettingsError, TrainingError
from textvane.functions.ngrams import NgramRange
from textvane.operators.alignment import MEAN, METHODS
from textvane.operators.word_vectors import VectorSettings
from textvane.plans.blend import blend_files
from textvane.plans.classify import classify, predict_saved, validate
from textvane.plans.export import export_classifier
from textvane.plans.neural import classify_neural
from textvane.plans.settings import MODES, JobSettings, NeuralSettings
from textvane.plans.stacking import predict_stack, stack_files
from textvane.plans.tuning import DEFAULT_CANDIDATES, tune

log = logging.getLogger("textvane")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 on a settings, input or training error."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        job = options.pop("job")
        if job in (classify, validate):
            options["vectors"] = _pop_settings(options, VectorSettings, "vector_")
        elif job is stack_files:
            options["files"] = dict(options["files"])
        result = job(SparkSession.builder.appName("textvane").getOrCreate(), **options)
    except (InputError, SettingsError, TrainingError) as error:
        log.error("error: %s", error)
        return 1
    if job is validate:
        result.drop("grid_auc").show(result.count(), truncate=False)
    elif result.output:
        log.info("wrote %s", result.output)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textvane", description="Classify texts and blend predictions on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.set_defaults(job=job)
        for path_option in [*required, *optional]:
            subparser.add_argument(
                f"--{path_option}", required=path_option in required, metavar="PATH"
            )
        return subparser

    classify_parser = add_command(
        "classify", classify, ["labeled", "artifacts"], ["test", "unlabeled", "output"]
    )
    for command_parser in (
        classify_parser,
        add_command(
            "validate", validate, ["labeled", "artifacts"], ["test", "unlabeled"]
        ),
    ):
        command_parser.epilog = f"Modes: {', '.join(MODES)}. Bases of a stack: {', '.join(JobSettings().all_presets())}."
        _add_settings_arguments(command_parser, JobSettings)
        _add_settings_arguments(command_parser, VectorSettings, "vector_")

    neural_parser = add_command(
        "neural",
        classify_neural,
        ["labeled", "test", "model", "artifacts"],
        ["tokenizer", "output"],
    )
    _add_settings_arguments(neural_parser, NeuralSettings)

    predict_parser = add_command("predict", predict_saved, ["model", "test", "output"])
    predict_parser.add_argument(
        "--text-column", metavar="NAME", help="the column that an MLlib pipeline reads"
    )
    add_command("export", export_classifier, ["model", "output"])
    blend_parser = add_command("blend", blend_files, ["output"], ["quarantine"])
    blend_parser.add_argument("--inputs", nargs="+", required=True, metavar="PATH")
    blend_parser.add_argument("--weights", nargs="*", type=float)
    blend_parser.add_argument("--method", choices=METHODS, default=MEAN)
    stack_parser = add_command(
        "stack", stack_files, ["labels", "scores", "artifacts", "output"]
    )
    stack_parser.add_argument(
        "--files",
        nargs="+",
        required=True,
        type=_parse_base_and_path,
        metavar="BASE=PATH",
    )
    predict_stack_parser = add_command(
        "predict-stack", predict_stack, ["stack", "test", "output"]
    )
    tune_parser = add_command(
        "tune", tune, ["labeled", "artifacts"], ["test", "output"]
    )
    tune_parser.add_argument(
        "--candidates",
        nargs="+",
        type=json.loads,
        default=DEFAULT_CANDIDATES,
        metavar="JSON",
    )
    tune_parser.add_argument("--cv-folds", type=int, default=5)
    for command_parser in (
        predict_parser,
        blend_parser,
        stack_parser,
        predict_stack_parser,
        tune_parser,
    ):
        command_parser.add_argument(
            "--single-file", action=argparse.BooleanOptionalAction, default=True
        )
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type, prefix: str = ""
) -> None:
    """Add a command-line option for each settings field whose default has a supported type."""
    for field in fields(settings_cls):
        default = field.default
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, int | float | str):
            kwargs = {"type": type(default)}
        elif isinstance(default, tuple):
            kwargs = {
                "type": lambda names: tuple(names.replace(",", " ").split()),
                "metavar": "A,B,...",
            }
        elif isinstance(default, NgramRange):
            kwargs = {
                "type": partial(_parse_ngram_range, default.block),
                "metavar": "MIN-MAX",
            }
        else:
            continue
        flag = f"--{prefix}{field.name}".replace("_", "-")
        parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)


def _parse_base_and_path(argument: str) -> tuple[str, str]:
    base, path = argument.split("=", 1)
    return base, path


def _parse_ngram_range(block: str, span: str) -> NgramRange:
    return NgramRange(block, *map(int, span.split("-")))


def _pop_settings(options: dict, settings_cls: type, prefix: str):
    return settings_cls(
        **{
            field.name: options.pop(prefix + field.name)
            for field in fields(settings_cls)
        }
    )
