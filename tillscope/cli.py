"""Run the shop analytics jobs. A job that fails ends the process with a non-zero status."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope import schemas
from tillscope.jobs.brand_table import BrandTable
from tillscope.jobs.customer_table import CustomerTable
from tillscope.jobs.exports import ingest_exports
from tillscope.jobs.feature_table import FeatureTable
from tillscope.jobs.recommendations import publish_recommendations
from tillscope.jobs.retraining import ServingModel
from tillscope.jobs.scoring import score_active_users, train_and_save
from tillscope.jobs.summary import last_run_progress, run_and_summarise
from tillscope.jobs.user_table import UserTable
from tillscope.models.selection import Search
from tillscope.operators import users
from tillscope.operators.cleaning import prepare
from tillscope.plans.catalogue import catalogue
from tillscope.sources import csv
from tillscope.sources.replay import stream_parquet
from tillscope.storage.store import Store
from tillscope.streaming.brands import LiveTopBrands
from tillscope.streaming.carts import LiveCartOutcomes
from tillscope.streaming.customers import LiveSegments
from tillscope.streaming.funnels import LiveHourlyFunnel, LiveTimeConversion
from tillscope.streaming.ingest import LiveFeatures
from tillscope.streaming.intent import LiveIntent
from tillscope.streaming.sessions import LiveSessions

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark remove a checkpoint once no result refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
NIGHTLY_TABLES = {
    "features": FeatureTable,
    "users": UserTable,
    "customers": CustomerTable,
    "brand-days": BrandTable,
}
LIVE_TABLES = {
    "live-features": LiveFeatures,
    "live-conversion": LiveTimeConversion,
    "live-hours": LiveHourlyFunnel,
    "live-brands": LiveTopBrands,
    "live-segments": LiveSegments,
    "live-sessions": LiveSessions,
    "live-carts": LiveCartOutcomes,
    "live-intent": LiveIntent,
}
FEATURE_SETS = {
    "all-rows": users.user_features,
    "browsing": users.leak_free_user_features,
    "past": users.point_in_time_features,
}


def analyse(args: Namespace) -> None:
    """Run the whole analysis on CSV exports and print its one-page summary."""
    search = Search(parallelism=args.parallelism)
    notation = csv.Notation(args.time_format)
    print(
        run_and_summarise(
            _get_spark_session(), args.csv, args.output, search, notation=notation
        ).page
    )


def progress(args: Namespace) -> None:
    """Tell from its log how far the latest analysis has got, or got before it was killed."""
    _export_or_show(
        last_run_progress(_get_spark_session(), args.output), args, preview_rows=100
    )


def gather(args: Namespace) -> None:
    """Store CSV exports with any column orders and ISO time formats as one typed table."""
    _export_or_show(ingest_exports(_get_spark_session(), args.csv, args.output), args)


def load(args: Namespace) -> None:
    """Build a nightly table from the interaction history."""
    NIGHTLY_TABLES[args.table](_get_spark_session(), args.root).load_history(
        _read_history(args)
    )


def apply(args: Namespace) -> None:
    """Apply to a nightly table the uploads that it has not seen."""
    applied = NIGHTLY_TABLES[args.table](_get_spark_session(), args.root).apply_uploads(
        _read_uploads(args)
    )
    print("Applied uploads:", ", ".join(applied) or "none")


def follow(args: Namespace) -> None:
    """Feed a live table the upload files (Parquet) or exports (CSV) that arrive in a folder."""
    spark = _get_spark_session()
    if args.format == "csv":
        form = args.header, csv.Notation(args.time_format)
        stream = csv.stream_interactions(spark, args.inbox, args.files_per_batch, *form)
    else:
        stream = stream_parquet(
            spark, args.inbox, schemas.UPLOADS, args.files_per_batch
        )
    table = LIVE_TABLES[args.table](spark, args.root)
    table.start(stream, args.every, args.state_stores).awaitTermination()


def show(args: Namespace) -> None:
    """Preview or export a nightly or live table."""
    _export_or_show(
        (NIGHTLY_TABLES | LIVE_TABLES)[args.table](
            _get_spark_session(), args.root
        ).read(),
        args,
    )


def unused(args: Namespace) -> None:
    """List the folders under a table or output folder that its current version does not need."""
    for folder in Store(_get_spark_session(), args.root).unused_folders():
        print(folder)


def train(args: Namespace) -> None:
    """Select a purchase model, save it and print its quality on held-out users."""
    labelled = FEATURE_SETS[args.features](prepare(_read_history(args)))
    search = Search(parallelism=args.parallelism)
    training = train_and_save(labelled, args.model, search, args.features == "browsing")
    training.evaluation().show(vertical=True)


def retrain(args: Namespace) -> None:
    """Fit a next-period model, let it serve unless the one in service is as good, and say where."""
    serving = ServingModel(_get_spark_session(), args.root)
    search = Search(parallelism=args.parallelism)
    labelled = users.point_in_time_features(prepare(_read_history(args)))
    (serving.retrain if serving.exists() else serving.install)(labelled, search)
    print(serving.folder())


def score(args: Namespace) -> None:
    """Score the users who are active in uploads with a saved model."""
    history = prepare(_read_history(args))
    uploads = prepare(_read_uploads(args))
    _export_or_show(score_active_users(history, uploads, args.model, args.root), args)


def recommend(args: Namespace) -> None:
    """Recommend products from the history, and mark those that the uploads bear out."""
    history = prepare(_read_history(args))
    uploads = prepare(_read_uploads(args))
    _export_or_show(publish_recommendations(history, uploads, args.root), args)


def query(args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _export_or_show(
        catalogue()[args.name].run(_get_spark_session(), args.data_dir), args
    )


def queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, entry in catalogue().items():
        print(f"{name:<29}{entry.purpose}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    args.run(args)


def _build_parser() -> ArgumentParser:
    arguments = {
        "csv": {"help": "a CSV export or a folder of them"},
        "output": {"help": "the folder that the results are published in"},
        "root": {"help": "the folder that the table is kept in"},
        "history": {"help": "the raw interactions"},
        "uploads": {"help": "the raw uploads, as Parquet"},
        "inbox": {"help": "the folder to watch"},
        "model": {"help": "the model's folder"},
        "name": {
            "choices": catalogue(),
            "metavar": "name",
            "help": "see the queries command",
        },
        "data_dir": {"help": "a folder with one <table>.parquet for each input table"},
        "--format": {
            "choices": ["parquet", "csv"],
            "default": "parquet",
            "help": "of the input",
        },
        "--features": {
            "choices": FEATURE_SETS,
            "default": "all-rows",
            "help": "to learn from",
        },
        "--header": {
            "default": csv.HEADER,
            "help": "the header line of arriving CSV exports",
        },
        "--time-format": {
            "default": csv.STRICT_PARSE_OPTIONS.time_format,
            "help": "of CSV exports: plain, iso or a Spark datetime pattern",
        },
        "--parallelism": {
            "type": int,
            "default": Search.parallelism,
            "help": "forests fitted at a time; fewer take less memory",
        },
        "--state-stores": {
            "type": int,
            "help": "partitions of the state, fixed by the first run",
        },
        "--every": {
            "help": 'keep running with batches this far apart, such as "5 minutes"'
        },
        "--files-per-batch": {
            "type": int,
            "help": "the most files that one batch takes",
        },
        "--export": {
            "help": "write all rows to this new Parquet folder instead of a preview"
        },
    }
    parser = ArgumentParser(prog="tillscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *names: str, tables: dict | None = None
    ) -> None:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if tables:
            sub.add_argument("table", choices=tables)
        for name in names:
            sub.add_argument(name, **arguments[name])

    form = ("--format", "--time-format")
    command(analyse, "csv", "output", "--time-format", "--parallelism")
    command(progress, "output", "--export")
    command(gather, "csv", "output", "--export")
    command(load, "root", "history", *form, tables=NIGHTLY_TABLES)
    command(apply, "root", "uploads", tables=NIGHTLY_TABLES)
    pacing = ("--every", "--files-per-batch", "--state-stores")
    command(follow, "root", "inbox", *form, "--header", *pacing, tables=LIVE_TABLES)
    command(show, "root", "--export", tables=NIGHTLY_TABLES | LIVE_TABLES)
    command(unused, "root")
    command(train, "model", "history", *form, "--features", "--parallelism")
    command(retrain, "root", "history", *form, "--parallelism")
    command(score, "model", "root", "history", "uploads", *form, "--export")
    command(recommend, "root", "history", "uploads", *form, "--export")
    command(query, "name", "data_dir", "--export")
    command(queries)
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("tillscope")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _read_history(args: Namespace) -> DataFrame:
    if args.format == "csv":
        notation = csv.Notation(args.time_format)
        return csv.read_interactions(
            _get_spark_session(), args.history, notation=notation
        )
    return _get_spark_session().read.schema(schemas.INTERACTIONS).parquet(args.history)


def _read_uploads(args: Namespace) -> DataFrame:
    return _get_spark_session().read.schema(schemas.UPLOADS).parquet(args.uploads)


def _export_or_show(rows: DataFrame, args: Namespace, preview_rows: int = 20) -> None:
    if args.export:
        rows.write.parquet(args.export)
    else:
        rows.show(preview_rows, truncate=40)
