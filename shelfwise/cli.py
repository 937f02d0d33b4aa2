"""Command-line interface. Commands are thin wrappers over ``shelfwise.plans`` or ``streaming``."""

import importlib
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.sampling import SAMPLE_FRACTION, SEED
from shelfwise.operators import profiling
from shelfwise.operators.interactions import MIN_SUPPORT
from shelfwise.operators.ranking import LIST_LENGTH
from shelfwise.plans import (
    catalogue,
    chain,
    conversion,
    landing,
    preparation,
    stages,
    updates,
)
from shelfwise.plans.refresh import RecommenderStore
from shelfwise.schemas import ITEM_KEY, META, REVIEW, SCHEMA_BY_KIND
from shelfwise.search.methods import (
    ExactSearch,
    ProjectionSearch,
    SearchMethod,
    SignatureSearch,
)
from shelfwise.search.neighbors import MAX_DISTANCE
from shelfwise.session import build_session
from shelfwise.sources.lake import CLEAN_ITEMS, CLEAN_REVIEWS, ITEM_VECTORS, Lake
from shelfwise.sources.parquet import read_parquet, write_parquet
from shelfwise.sources.versioned import VersionedTable
from shelfwise.streaming.feeds import LineFeed, ParquetFeed
from shelfwise.streaming.items import ConvertItems, ItemUpsert
from shelfwise.streaming.profiles import Recommendations, UserProfiles
from shelfwise.streaming.reviews import CleanReviews, DailyStats, LatestReviews
from shelfwise.streaming.sessions import ReviewSessions
from shelfwise.streaming.support import MinSupport

STREAM_JOBS = {
    "convert-items": ConvertItems,
    "item-upsert": ItemUpsert,
    "clean-reviews": CleanReviews,
    "latest-reviews": LatestReviews,
    "daily-stats": DailyStats,
    "min-support": MinSupport,
    "sessions": ReviewSessions,
    "user-profiles": UserProfiles,
    "recommendations": Recommendations,
}

MAX_DISPLAY_ROWS = 200
MAX_COLUMN_WIDTH = 120

Command = Callable[[SparkSession, Namespace], int | None]


def _land(spark: SparkSession, args: Namespace) -> int:
    """Land the planned JSON-lines datasets as all-text Parquet; exits with 1 if one fails."""
    plan = read_parquet(spark, args.plan)
    report = landing.run_landing_plan(
        spark, args.source, args.target, plan, args.resume
    )
    report.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
    return 0 if report.filter("status = 'failed'").isEmpty() else 1


def _land_all_fields(spark: SparkSession, args: Namespace) -> None:
    """Land all JSON-lines datasets with a text column for every field that they hold."""
    for kind in SCHEMA_BY_KIND:
        landing.land_all_fields(Lake(spark, args.target), args.source, kind)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show five rows of every landed dataset."""
    landing.preview_landed(Lake(spark, args.lake)).show(
        MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON lines to typed Parquet, and account for every line."""
    conversion.convert_lines(
        spark, args.source, args.target, SCHEMA_BY_KIND.get(args.kind)
    )
    conversion.reconcile_counts(spark, args.source, args.target).show(
        MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH
    )


def _prepare_catalogue(spark: SparkSession, args: Namespace) -> None:
    """Convert item lines without a schema, check the counts, profile them and clean the titles."""
    catalogue.prepare_catalogue(spark, args.source, args.target)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show the size, schema, largest categories and gaps of a typed item table."""
    items = read_parquet(spark, args.source)
    for build_report in (profiling.profile_table, profiling.profile_nulls):
        build_report(items).show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)


def _normalize_titles(spark: SparkSession, args: Namespace) -> None:
    """Add clean titles and their tokens to a typed item table."""
    preparation.normalize_titles(spark, args.source, args.target)


def _min_support(spark: SparkSession, args: Namespace) -> None:
    """Keep the interactions of well-reviewed items, then of active users, from review lines."""
    preparation.filter_min_support(
        spark, args.source, args.target, args.min_item, args.min_user
    )


def _clean_reviews(spark: SparkSession, args: Namespace) -> None:
    """Type and clean the landed reviews of a lake."""
    stages.clean_reviews(Lake(spark, args.lake), args.categories, args.null_tokens)


def _clean_items(spark: SparkSession, args: Namespace) -> None:
    """Type the landed items of a lake and build their combined texts."""
    lake = Lake(spark, args.lake)
    stages.clean_items(lake, args.categories, args.null_tokens, not args.literal_lists)


def _item_vectors(spark: SparkSession, args: Namespace) -> None:
    """Build TF-IDF vectors from the clean items of a lake."""
    stages.item_vectors(Lake(spark, args.lake), args.categories)


def _user_profiles(spark: SparkSession, args: Namespace) -> None:
    """Build user profiles from the clean reviews and item vectors of a lake."""
    stages.user_profiles(
        Lake(spark, args.lake), args.categories, args.fraction, args.seed
    )


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Build each profiled user's list of nearest items."""
    lake = Lake(spark, args.lake)
    stages.recommendations(
        lake, args.categories, args.k, args.max_distance, _build_search_method(args)
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run or resume all stages, from JSON lines to stored recommendations."""
    chain.recommend_from_source(
        spark,
        args.source,
        args.target,
        args.categories,
        args.fraction,
        args.seed,
        args.k,
        args.max_distance,
        _build_search_method(args),
    )


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of numbered lines to a versioned table of clean items or reviews."""
    merge_keys, apply_updates = {
        META: (ITEM_KEY, updates.upsert_items),
        REVIEW: (updates.REVIEW_KEY, updates.merge_reviews),
    }[args.kind]
    table = VersionedTable(spark, args.table, merge_keys)
    if args.start_from and table.latest_version() is None:
        table.overwrite(read_parquet(spark, args.start_from))
    apply_updates(table, read_parquet(spark, args.lines))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply Parquet tables of numbered item and review lines to a stored recommender."""
    store = RecommenderStore(spark, args.store)
    if store.lists.latest_version() is None:
        if args.start_from is None:
            raise SystemExit(
                f"{args.store} holds no recommender yet; fill it with --start-from."
            )
        lake = Lake(spark, args.start_from)
        store.build(lake.read(CLEAN_ITEMS), lake.read(CLEAN_REVIEWS))
    store.refresh(
        read_parquet(spark, args.item_lines), read_parquet(spark, args.review_lines)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder of Parquet files; convert-items reads JSON lines."""
    job_type, inputs = STREAM_JOBS[args.job], []
    if issubclass(job_type, UserProfiles):
        if args.lake is None:
            raise SystemExit(f"{args.job} needs --lake, to read the item vectors from.")
        inputs.append(Lake(spark, args.lake).read(ITEM_VECTORS))
    if job_type is ConvertItems:
        feed = LineFeed(args.feed, args.files_per_batch)
    else:
        feed = ParquetFeed(
            args.feed, read_parquet(spark, args.feed).schema, args.files_per_batch
        )
    job = job_type(spark, args.target, *inputs)
    job.start(feed.stream(spark), args.interval).awaitTermination()
    job.read().show(truncate=MAX_COLUMN_WIDTH)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, such as reports.user_activity, on a folder of tables."""
    result = args.name(spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=MAX_COLUMN_WIDTH)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"shelfwise.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(
            f"shelfwise.queries has no {name!r}; use module.function"
        ) from None


def _build_search_method(args: Namespace) -> SearchMethod:
    return {
        "exact": ExactSearch(),
        "signature": SignatureSearch(args.effort, args.seed),
        "lsh": ProjectionSearch(args.bucket_length, args.num_tables, args.seed),
    }[args.method]


def _build_shared_options() -> Namespace:
    groups = ("scope", "nulls", "seed", "sample", "search")
    shared = Namespace(**{group: ArgumentParser(add_help=False) for group in groups})
    shared.scope.add_argument(
        "--categories", nargs="+", help="work on these only (default: all)"
    )
    shared.nulls.add_argument(
        "--null-tokens", nargs="+", default=[], help="words that mean null"
    )
    shared.seed.add_argument("--seed", type=int, default=SEED)
    shared.sample.add_argument(
        "--fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="share of the users to profile",
    )
    add_arg = shared.search.add_argument
    add_arg("--k", type=int, default=LIST_LENGTH, help="length of the lists")
    add_arg("--max-distance", type=float, default=MAX_DISTANCE, help="strict cut-off")
    add_arg("--method", choices=["exact", "signature", "lsh"], default="exact")
    add_arg(
        "--effort",
        type=int,
        default=SignatureSearch.effort,
        help="for the signature method",
    )
    add_arg(
        "--bucket-length",
        type=float,
        default=ProjectionSearch.bucket_length,
        help="for lsh",
    )
    add_arg(
        "--num-tables", type=int, default=ProjectionSearch.num_tables, help="for lsh"
    )
    return shared


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "shelfwise", description="Review analytics and recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared = _build_shared_options()

    def add_command(
        name: str, handler: Command, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    land = add_command("land", _land, "source target plan")
    land.add_argument(
        "--resume", action="store_true", help="keep the finished datasets"
    )
    add_command("land-all-fields", _land_all_fields, "source target")
    add_command("preview", _preview, "lake")
    convert = add_command("convert", _convert, "source target")
    convert.add_argument(
        "--kind", choices=SCHEMA_BY_KIND, help="default: infer the schema"
    )
    add_command("prepare-catalogue", _prepare_catalogue, "source target")
    add_command("profile", _profile, "source")
    add_command("normalize-titles", _normalize_titles, "source target")
    support = add_command("min-support", _min_support, "source target")
    support.add_argument("--min-item", type=int, default=MIN_SUPPORT)
    support.add_argument("--min-user", type=int, default=MIN_SUPPORT)
    add_command("clean-reviews", _clean_reviews, "lake", shared.scope, shared.nulls)
    items = add_command("clean-items", _clean_items, "lake", shared.scope, shared.nulls)
    items.add_argument(
        "--literal-lists", action="store_true", help="lists are Python literals"
    )
    add_command("item-vectors", _item_vectors, "lake", shared.scope)
    add_command(
        "user-profiles",
        _user_profiles,
        "lake",
        shared.scope,
        shared.seed,
        shared.sample,
    )
    add_command(
        "recommend", _recommend, "lake", shared.scope, shared.seed, shared.search
    )
    add_command(
        "run",
        _run,
        "source target",
        shared.scope,
        shared.seed,
        shared.sample,
        shared.search,
    )
    apply = add_command("apply", _apply, "lines table")
    apply.add_argument("--kind", choices=SCHEMA_BY_KIND, required=True)
    apply.add_argument(
        "--start-from", help="clean Parquet rows to fill a new table with first"
    )
    refresh = add_command("refresh", _refresh, "store item_lines review_lines")
    refresh.add_argument(
        "--start-from", help="a lake whose clean tables fill a new store first"
    )
    stream = add_command("stream", _stream, "feed target")
    stream.add_argument("--job", choices=STREAM_JOBS, required=True)
    stream.add_argument("--interval", help='keep running, for example every "1 minute"')
    stream.add_argument("--files-per-batch", type=int, default=LineFeed.files_per_batch)
    stream.add_argument(
        "--lake", help="the lake whose item vectors profiles are built from"
    )
    query = add_command("query", _query, "")
    query.add_argument("name", type=_resolve_query)
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="store the result here as Parquet (default: show it)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
