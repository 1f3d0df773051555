"""Run the jobs and named queries from the command line."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import collaborative, explore, latent, prepare, report, train
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.models.refresh import RefreshableModel
from halfstar.operators.sampling import DEFAULT_SEED
from halfstar.plans.catalog import named_queries
from halfstar.plans.inputs import DataFolder
from halfstar.session import build_session
from halfstar.sources import schemas
from halfstar.sources.archive import read_catalogue
from halfstar.sources.rating_store import RatingStore
from halfstar.sources.scratch import clear_scratch
from halfstar.sources.tables import write_table
from halfstar.streaming.feed import StreamJob, read_feed
from halfstar.streaming.ingest import CurrentRatings, LineIngest, read_line_stream
from halfstar.streaming.scoring import ErrorMonitor, EventPredictions
from halfstar.streaming.summaries import MovieEffects, WeeklyMeans

Command = Callable[[SparkSession, Namespace], DataFrame]

MAX_DISPLAY_ROWS = 25

_ARGUMENTS = {
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--ratings": {
        "required": True,
        "help": "rating lines: text files or a .parquet line table",
    },
    "--movies": {
        "required": True,
        "help": "catalogue lines: text files or a .parquet line table",
    },
    "--data": {
        "required": True,
        "help": "folder with ratings.parquet, movies.parquet and so on",
    },
    "--events": {"required": True, "help": "Parquet files of rating events"},
    "--inbox": {
        "required": True,
        "help": "folder in which the files of the stream arrive",
    },
    "--model": {
        "required": True,
        "help": "the model folder that a command or query saved",
    },
    "--output": {"required": True, "help": "folder for the results"},
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the random draws",
    },
    "--penalty": {
        "type": float,
        "default": DEFAULT_PENALTY,
        "help": "shrinkage of the effects",
    },
    "--every": {
        "help": "keep running with this interval, such as '1 minute'; else catch up, stop"
    },
}
_ARCHIVE_JOB_ARGS = ("--ratings", "--movies", "--output", "--seed")
_STREAM_JOB_ARGS = ("--inbox", "--output", "--every")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, show the first rows of its result and clean up its intermediate tables."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=70)
    finally:
        clear_scratch(spark)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments, setting ``run`` to the selected command's handler."""
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("prepare", *_ARCHIVE_JOB_ARGS)
def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split an archive into dev and validation sets and save them."""
    return prepare.prepare_archive(
        spark, args.ratings, args.movies, args.output, args.seed
    ).ratings


@_register_command("train", *_ARCHIVE_JOB_ARGS)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split an archive, then tune, validate and save the additive model."""
    return train.train_from_archive(
        spark, args.ratings, args.movies, args.output, args.seed
    )


@_register_command("report", *_ARCHIVE_JOB_ARGS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full analysis of an archive."""
    return report.build_full_report(
        spark, args.ratings, args.movies, args.output, args.seed
    )


@_register_command("explore", "--data", "--output")
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the source tables for the exploratory charts."""
    data = DataFolder(spark, args.data)
    return explore.explore(data.ratings(), data.movies(), args.output)


@_register_command("fit", "--data", "--output", "--penalty")
def _fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the five-effect model with a given penalty and save it."""
    data = DataFolder(spark, args.data)
    return train.fit_and_save(
        data.ratings(), data.movies(), args.output, args.penalty
    ).effects()


@_register_command("cross-validate", "--data", "--output", "--seed")
def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Choose the penalty by four-fold cross-validation."""
    data = DataFolder(spark, args.data)
    curves = train.cross_validate(data.ratings(), data.movies(), args.output, args.seed)
    return curves.filter("is_best")


@_register_command("neighborhoods", "--data", "--output", "--seed")
def _neighborhoods(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate and tune user-based and item-based collaborative filtering."""
    ratings = DataFolder(spark, args.data).ratings()
    return collaborative.tune_neighborhoods(ratings, args.output, args.seed)


@_register_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query and write its result alongside any models and tables it saves."""
    query = named_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output_dir
        else query(spark, args.data)
    )
    return write_table(result, args.output, args.name)


@_register_command("merge", "--data", "--events", "--output")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge events into the rating store, initializing it from the data folder if needed."""
    store = RatingStore(spark, args.output)
    if not store.exists():
        store.upsert(DataFolder(spark, args.data).ratings())
    return store.merge(_read_events(spark, args)).groupBy("action").count()


@_register_command("fold-in", "--model", "--data", "--output")
def _fold_in(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store new users' latent factors from a saved factorization without retraining."""
    ratings = DataFolder(spark, args.data).ratings("newcomer_ratings")
    return latent.fold_in_users(args.model, ratings, args.output).tables["user"]


@_register_command("refresh", "--data", "--events", "--output", "--penalty")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a saved movie and user model with events, fitting it on the data folder if missing."""
    model = RefreshableModel(spark, args.output)
    if not model.exists():
        model.create(DataFolder(spark, args.data).ratings(), args.penalty)
    return model.refresh(_read_events(spark, args))


@_register_command("stream-lines", "--movies", *_STREAM_JOB_ARGS)
def _stream_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse incoming text files of rating lines into model input."""
    movies = read_catalogue(spark, args.movies, args.output)
    job = LineIngest(spark, args.output, movies)
    return _run_streaming_job(job, read_line_stream(spark, args.inbox), args.every)


@_register_command("stream-current-ratings", *_STREAM_JOB_ARGS)
def _stream_current_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the latest rating for each user and movie."""
    return _run_streaming_job(
        CurrentRatings(spark, args.output), read_feed(spark, args.inbox), args.every
    )


@_register_command("stream-weekly-means", *_STREAM_JOB_ARGS)
def _stream_weekly_means(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the mean rating per week."""
    return _run_streaming_job(
        WeeklyMeans(spark, args.output), read_feed(spark, args.inbox), args.every
    )


@_register_command("stream-movie-effects", "--penalty", *_STREAM_JOB_ARGS)
def _stream_movie_effects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain each movie's regularized bias."""
    job = MovieEffects(spark, args.output, args.penalty)
    return _run_streaming_job(job, read_feed(spark, args.inbox), args.every)


@_register_command("stream-predictions", "--model", "--data", *_STREAM_JOB_ARGS)
def _stream_predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score incoming events with a saved model."""
    job = EventPredictions(
        spark, args.output, args.model, DataFolder(spark, args.data).movies()
    )
    return _run_streaming_job(job, read_feed(spark, args.inbox), args.every)


@_register_command("stream-errors", "--model", "--data", *_STREAM_JOB_ARGS)
def _stream_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor a saved model's daily prediction error."""
    job = ErrorMonitor(
        spark, args.output, args.model, DataFolder(spark, args.data).movies()
    )
    return _run_streaming_job(job, read_feed(spark, args.inbox), args.every)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(args.events)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, interval: str | None
) -> DataFrame:
    if interval is None:
        return job.catch_up(stream)
    job.start(stream, interval).awaitTermination()
    return job.read()
