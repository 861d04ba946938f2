"""Run a job or a built-in analysis from the command line."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cellfade.errors import InputError, SetupError
from cellfade.plans import end_to_end, features, fits, intake, matrices, models, refresh
from cellfade.queries.catalogue import ANALYSES
from cellfade.sources.tables import Table
from cellfade.streaming import feed, readouts


def analyse(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a built-in analysis on a data folder, and write the result to a table or show its first rows."""
    if name not in ANALYSES:
        raise InputError(
            f"there is no analysis named {name}; choose from {', '.join(sorted(ANALYSES))}"
        )
    result = ANALYSES[name](spark, data)
    if output is None:
        result.show(truncate=48)
    else:
        Table(spark, output, name).write(result)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a table with accumulated patches or appends into a single folder of Parquet files."""
    Table(spark, table).compact()


def list_unused_folders(spark: SparkSession, table: str) -> None:
    """List a table's superseded and orphaned folders, which can be deleted once they have no active readers."""
    for folder in Table(spark, table).unused_folders():
        print(folder)


# Each command's options are generated from its function signature, and its help text from the docstring.
COMMANDS: dict[str, Callable] = {
    "validate": intake.validate_readouts,
    "integrate": intake.integrate_readouts,
    "repair-counters": intake.repair_counter_resets,
    "field-matrix": matrices.build_field_matrix,
    "lab-matrix": matrices.build_lab_matrix,
    "shape-matrix": matrices.build_shape_matrix,
    "masked-matrix": matrices.build_masked_matrix,
    "sampled-matrix": matrices.estimate_field_matrix,
    "histogram-features": features.build_histogram_features,
    "shape-features": features.build_shape_features,
    "feature-matrix": features.build_feature_correlation,
    "feature-datasets": features.build_feature_datasets,
    "pca-features": features.build_pca_features,
    "global-pca-features": features.build_global_pca_features,
    "pls-models": features.build_pls_models,
    "extract-histograms": end_to_end.extract_histogram_features,
    "extract-shapes": end_to_end.extract_shape_features,
    "fit": fits.build_histogram_fits,
    "backfill-fits": fits.backfill_fits,
    "histogram-arrays": fits.build_histogram_arrays,
    "shape-parameters": fits.build_shape_parameters,
    "upsert": refresh.upsert_readouts,
    "refresh-scores": refresh.refresh_scores,
    "refresh-correlations": refresh.refresh_correlations,
    "lab-health-model": models.transfer_lab_model,
    "histogram-health-model": models.learn_health_from_histograms,
    "shape-health-model": models.learn_health_from_shapes,
    "usage-clusters": models.cluster_usage,
    "stream-intake": readouts.take_in_readouts,
    "stream-health": readouts.track_vehicle_health,
    "stream-forecasts": readouts.forecast_fade,
    "stream-correlations": readouts.track_vehicle_correlations,
    "stream-weekly": readouts.monitor_weekly_health,
    "stream-changes": feed.follow_changes,
    "stream-scores": feed.score_changes,
    "stream-fits": feed.fit_changes,
    "analyse": analyse,
    "compact": compact_table,
    "unused-folders": list_unused_folders,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 2 if the input or session configuration is invalid."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cellfade").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false"} | dict(options["conf"])
    spark = (
        SparkSession.builder.appName(f"cellfade {options['command']}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    command = COMMANDS[options["command"]]
    try:
        command(spark, **_build_arguments(command, options))
    except (InputError, SetupError) as error:
        print(f"cellfade: {error}", file=sys.stderr)
        return 2
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="cellfade", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclasses such as ``Selection`` into one option per field."""
    for parameter in _get_parameters(function):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is inspect.Parameter.empty
        if parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
            continue
        parser.add_argument(
            option,
            type=next(
                iter(typing.get_args(parameter.annotation)), parameter.annotation
            ),
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def _build_arguments(function: Callable, options: dict) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        cls = parameter.annotation
        return (
            cls(**_build_arguments(cls, options))
            if dataclasses.is_dataclass(cls)
            else options[parameter.name]
        )

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(function)
    }
