"""The jobs as commands: ``gaugeworks <command> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.models.boosted import BoostingSettings
from gaugeworks.models.registry import CoefficientTable, ModelRegistry, ModelSource
from gaugeworks.plans import measurements, photos, records
from gaugeworks.plans.feeds.arrivals import UPLOAD_PARAMETER_NAMES, create_upload_df
from gaugeworks.plans.feeds.job import FeedSetup, load_uploads, require_loaded
from gaugeworks.plans.feeds.tables import FeedStore
from gaugeworks.plans.scoring import job as scoring
from gaugeworks.plans.scoring.classes import Classifier
from gaugeworks.plans.scoring.manifest import collect_model_specs
from gaugeworks.plans.training.job import train_from_csv
from gaugeworks.plans.training.manifest_models import (
    ManifestTraining,
    train_listed_models,
)
from gaugeworks.plans.training.matrix import INPUTS, TARGETS, TrainingSpec
from gaugeworks.plans.training.runs import train_from_exports
from gaugeworks.queries.catalog import find_queries
from gaugeworks.session import build_session
from gaugeworks.sources.images import read_image_folder
from gaugeworks.sources.tables import MEASUREMENTS_SCHEMA, UPLOADS_SCHEMA
from gaugeworks.sources.versioned import VersionedTable, save_table
from gaugeworks.streaming import measurements as monitoring
from gaugeworks.streaming.core import Schedule, report_pending_files, read_file_stream
from gaugeworks.streaming.feeds import start_loading
from gaugeworks.streaming.scoring import start_scoring
from gaugeworks.workspace import temporary_results

Options = argparse.Namespace

_MONITORING_STREAMS = {
    "land": monitoring.start_landing,
    "statistics": monitoring.start_feature_statistics,
    "counts": monitoring.start_daily_counts,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        options.run(spark, options)


def score(spark: SparkSession, options: Options) -> None:
    """Write one prediction report per instrument file, from a CSV export or a folder of them."""
    setup = _load_scoring_setup(spark, options)
    scoring.score_files(spark, options.input, options.output, setup, options.strict)


def load(spark: SparkSession, options: Options) -> None:
    """Validate and publish a Parquet table of uploads."""
    _load_uploads(spark, options, spark.read.parquet(options.input))


def load_one(spark: SparkSession, options: Options) -> None:
    """Validate and publish a single uploaded file."""
    parameters = {name: getattr(options, name) for name in UPLOAD_PARAMETER_NAMES}
    _load_uploads(spark, options, create_upload_df(spark, **parameters))


def train(spark: SparkSession, options: Options) -> None:
    """Train, prune, refit and save boosted trees from the wide CSV export."""
    spec = TrainingSpec(
        inputs=options.inputs,
        targets=options.targets,
        label=options.label or options.targets[0],
        boosting=_build_boosting_settings(options),
    )
    registry = ModelRegistry(spark, options.models)
    train_from_csv(spark, options.input, options.output, registry, options.name, spec)


def train_exports(spark: SparkSession, options: Options) -> None:
    """Train, prune, refit and save boosted trees from the .txt exports directly in a folder."""
    spec = TrainingSpec(
        inputs=options.inputs,
        label=options.label,
        boosting=_build_boosting_settings(options),
    )
    registry = ModelRegistry(spark, options.models)
    train_from_exports(
        spark, options.input, options.output, registry, options.name, spec
    )


def train_manifest(spark: SparkSession, options: Options) -> None:
    """Train and save every model of the manifest from raw CSV exports."""
    train_listed_models(
        measurements.read_exports(spark, options.input).all_rows(),
        Classifier.from_table(spark.read.parquet(options.rules)),
        collect_model_specs(scoring.read_manifest_csv(spark, options.manifest)),
        ModelRegistry(spark, options.models),
        options.output,
        ManifestTraining(
            _build_boosting_settings(options) if options.boosted else None
        ),
    )


def promote(spark: SparkSession, options: Options) -> None:
    """Mark a saved version of a model with a stage."""
    ModelRegistry(spark, options.models).set_stage(
        options.name, options.version, options.stage
    )


def predict(spark: SparkSession, options: Options) -> None:
    """Score a wide Parquet table with a saved model."""
    model = ModelRegistry(spark, options.models).load(options.name, options.version)
    names = [f"predicted_{output}" for output in model.outputs]
    save_table(model.predict(spark.read.parquet(options.input), names), options.output)


def machine_features(spark: SparkSession, options: Options) -> None:
    """Build the long training table from the .txt exports directly in a folder."""
    measurements.build_machine_features_from_folder(
        spark, options.input, options.output
    )


def archive(spark: SparkSession, options: Options) -> None:
    """Store raw CSV exports as a Parquet archive by month."""
    raw = measurements.read_exports(spark, options.input).all_rows()
    measurements.archive_by_month(raw, options.output)


def replay(spark: SparkSession, options: Options) -> None:
    """Bring a table of books up to date with a Parquet log of calls."""
    records.replay_calls(
        VersionedTable(spark, options.output), spark.read.parquet(options.input)
    )


def pixels(spark: SparkSession, options: Options) -> None:
    """Decode a folder tree of image files into a table of pixels."""
    table = photos.build_pixel_table_from_folder(
        spark, options.input, f"{options.output}/rejected"
    )
    save_table(table, f"{options.output}/pixels")


def previews(spark: SparkSession, options: Options) -> None:
    """Write a mirrored, halved PNG preview of every photo in a folder tree."""
    photos.make_previews(read_image_folder(spark, options.input), options.output)


def watch_measurements(spark: SparkSession, options: Options) -> None:
    """Land or monitor the Parquet files of measurements that arrive in a folder."""
    arrivals = _read_input_stream(spark, options, MEASUREMENTS_SCHEMA)
    start = _MONITORING_STREAMS[options.keep]
    start(arrivals, options.output, _build_schedule(options)).awaitTermination()


def watch_score(spark: SparkSession, options: Options) -> None:
    """Keep a report table up to date with the Parquet files of measurements that arrive."""
    arrivals = _read_input_stream(spark, options, MEASUREMENTS_SCHEMA)
    setup = _load_scoring_setup(spark, options)
    start_scoring(
        arrivals, setup, options.output, _build_schedule(options)
    ).awaitTermination()


def watch_load(spark: SparkSession, options: Options) -> None:
    """Validate and publish the Parquet files of uploads that arrive in a folder."""
    arrivals = _read_input_stream(spark, options, UPLOADS_SCHEMA)
    setup = _load_feed_setup(spark, options)
    store = FeedStore(spark, options.output)
    start_loading(arrivals, setup, store, _build_schedule(options)).awaitTermination()


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of Parquet tables and store its result."""
    save_table(find_queries()[options.name](spark, options.input), options.output)


def show(spark: SparkSession, options: Options) -> None:
    """Print the first rows of a table that a job wrote, and the folders that hold its files."""
    table = VersionedTable(spark, options.table)
    table.read().show(truncate=False)
    print(*table.folders(), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per function above, named after it."""
    parser = argparse.ArgumentParser(prog="gaugeworks")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable,
        *option_sets: Callable,
        paths: Sequence[str] = ("input", "output"),
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        for add_options in option_sets:
            add_options(command.add_argument)
        return command.add_argument

    add(score, _manifest_options, _scoring_options, _strict_option)
    add(load, _feed_options, _strict_option)
    option = add(load_one, _feed_options, _strict_option, paths=["output"])
    for name in UPLOAD_PARAMETER_NAMES:
        option(f"--{name.replace('_', '-')}", required=True)
    add(train, _model_options, _training_options, _tree_options)
    option = add(train_exports, _model_options, _tree_options)
    option("--inputs", nargs="+", required=True, help="the features to fit on")
    option("--label", required=True, help="the feature to fit")
    option = add(train_manifest, _manifest_options, _tree_options)
    option("--models", required=True, help="folder of models")
    option(
        "--boosted",
        action="store_true",
        help="fit boosted trees instead of least squares",
    )
    add(promote, _model_options, _version_option, paths=[])(
        "--stage", default="production"
    )
    add(predict, _model_options, _version_option)
    for run in (machine_features, archive, replay, pixels, previews):
        add(run)
    add(watch_measurements, _stream_options)(
        "--keep", choices=_MONITORING_STREAMS, default="land"
    )
    add(watch_score, _stream_options, _manifest_options, _scoring_options)
    add(watch_load, _stream_options, _feed_options)
    add(query)(
        "--name",
        required=True,
        choices=find_queries(),
        metavar="NAME",
        help="%(choices)s",
    )
    add(show, paths=["table"])
    return parser


def _manifest_options(option: Callable) -> None:
    option("--rules", required=True, help="Parquet table of feature rules")
    option("--manifest", required=True, help="CSV list of models")


def _scoring_options(option: Callable) -> None:
    option("--limits", required=True, help="CSV list of limits")
    option(
        "--models",
        required=True,
        help="folder of models, or .parquet table of coefficients",
    )
    option(
        "--version", default="1", help="a version number, or a stage such as production"
    )


def _strict_option(option: Callable) -> None:
    option(
        "--strict",
        action="store_true",
        help="end with an error if there is any problem",
    )


def _feed_options(option: Callable) -> None:
    option("--registry", required=True, help="Parquet table of known feeds")
    option("--config", required=True, help="Parquet table of settings per environment")
    option(
        "--archive-root", default=FeedSetup.archive_root, help="where the buckets are"
    )


def _model_options(option: Callable) -> None:
    option("--models", required=True, help="folder of models")
    option("--name", required=True, help="the model's name")


def _version_option(option: Callable) -> None:
    option("--version", type=int, required=True)


def _training_options(option: Callable) -> None:
    option("--inputs", nargs="+", default=INPUTS)
    option("--targets", nargs="+", default=TARGETS)
    option("--label", help="the target to fit; by default the first")


def _tree_options(option: Callable) -> None:
    option("--trees", type=int, default=BoostingSettings.trees)
    option("--depth", type=int, default=BoostingSettings.depth)


def _stream_options(option: Callable) -> None:
    option(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    option(
        "--interval",
        help='such as "1 minute"; without it, stop when all files are handled',
    )


def _build_boosting_settings(options: Options) -> BoostingSettings:
    return BoostingSettings(trees=options.trees, depth=options.depth)


def _read_input_stream(spark: SparkSession, options: Options, schema: str) -> DataFrame:
    report_pending_files(spark, options.input, f"{options.checkpoint}/waiting_files")
    return read_file_stream(spark, options.input, schema)


def _load_scoring_setup(spark: SparkSession, options: Options) -> scoring.ScoringSetup:
    return scoring.ScoringSetup.from_csv(
        spark,
        manifest=options.manifest,
        limits=options.limits,
        classifier=Classifier.from_table(spark.read.parquet(options.rules)),
        source=_open_model_source(spark, options.models),
        version=int(options.version) if options.version.isdigit() else options.version,
    )


def _open_model_source(spark: SparkSession, path: str) -> ModelSource:
    if path.endswith(".parquet"):
        return CoefficientTable(spark.read.parquet(path))
    return ModelRegistry(spark, path)


def _load_feed_setup(spark: SparkSession, options: Options) -> FeedSetup:
    registry = spark.read.parquet(options.registry)
    config = spark.read.parquet(options.config)
    return FeedSetup(registry, config, archive_root=options.archive_root)


def _load_uploads(spark: SparkSession, options: Options, uploads: DataFrame) -> None:
    results = load_uploads(
        uploads, _load_feed_setup(spark, options), FeedStore(spark, options.output)
    )
    results.groupBy("outcome").count().show()
    if options.strict:
        require_loaded(results)


def _build_schedule(options: Options) -> Schedule:
    return Schedule(options.checkpoint, options.interval)
