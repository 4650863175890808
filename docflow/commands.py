"""Commands that run the real pipelines over the user's own files, collections and names.

All paths are relative to the folder given with ``--folder``. Collections are named
``database.collection``. Every command checks its inputs first, so a wrong name leaves
existing collections and files as they are.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docflow.operators import collection as coll
from docflow.plans.airports import export_documents, import_airport_files
from docflow.plans.recommender import interactions, items
from docflow.session import path_exists
from docflow.sinks.files import publish_files, publish_single_file
from docflow.sources.csv_files import read_csv_typed


def _inside(folder: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/") or "://" in path:
        raise ValueError(f"{path!r} must be a path inside {folder}")
    return f"{folder.rstrip('/')}/{path}"


def _input(spark: SparkSession, folder: str, path: str) -> str:
    found = _inside(folder, path)
    if not path_exists(spark, found):
        raise FileNotFoundError(f"there is no {found}")
    return found


def _collection(folder: str, name: str) -> str:
    database, dot, collection = name.partition(".")
    if not (database and dot and collection) or "/" in name:
        raise ValueError(f"{name!r} must have the form database.collection")
    return coll.collection_path(folder, database, collection)


def _stored(spark: SparkSession, folder: str, name: str) -> str:
    path = _collection(folder, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"there is no collection {name} in {folder}")
    return path


def _split(path: str) -> tuple[str, str]:
    folder, _, name = path.rpartition("/")
    return folder, name


def import_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import JSON Lines files, whole documents, into a collection."""
    source, target = _input(spark, args.folder, args.source), _collection(args.folder, args.collection)
    quarantine = _inside(args.folder, args.quarantine) if args.quarantine else None
    import_airport_files(spark, source, target, quarantine, load_id=args.load_id, strict=args.strict or not quarantine)


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into collections, one document per record."""
    pairs = [pair.partition("=") for pair in args.files]
    if not all(equals and path for _, equals, path in pairs):
        raise ValueError("give each file as database.collection=path")
    loads = [(_collection(args.folder, name), read_csv_typed(spark, _input(spark, args.folder, path))) for name, _, path in pairs]
    for target, table in loads:
        # Before the first load is written, so that no conflict stops halfway.
        coll.check_field_types(table.schema, coll.stored_schema(spark, target))
    load_id = args.load_id or coll.new_load_id()
    for target, table in loads:
        coll.append_documents(table, target, load_id=load_id)


def _fields(spark: SparkSession, path: str) -> DataFrame:
    return coll.read_collection(spark, path).drop(coll.LOAD_ID)


def export_collection(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a collection, ids included, as one JSON Lines file."""
    source = _stored(spark, args.folder, args.collection)
    folder, name = _split(_inside(args.folder, args.target))
    if "doc" in dict(_fields(spark, source).dtypes):
        export_documents(spark, source, folder, name)
    else:
        publish_single_file(_fields(spark, source), folder, name, fmt="json")


def publish_datasets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish interactions and items for a recommender as two CSV files."""
    ratings, tags, movies = (_fields(spark, _stored(spark, args.folder, name)) for name in (args.ratings, args.tags, args.movies))
    targets = [_split(_inside(args.folder, path)) for path in (args.interactions, args.items)]
    publish_files([(table, *target, "csv") for table, target in zip((interactions(ratings), items(tags, movies)), targets)])


COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], dict[str, dict]]] = {
    "import": (import_documents, {
        "source": {"help": "folder of JSON Lines files"},
        "collection": {"help": "target, as database.collection"},
        "--quarantine": {"help": "folder for lines that aren't one JSON object; without it the first one fails the import"},
        "--strict": {"action": "store_true", "help": "fail on the first such line"},
        "--load-id": {"help": "name of this load; loading again under the same name replaces it"},
    }),
    "load": (load_csv, {
        "files": {"nargs": "+", "metavar": "database.collection=path", "help": "target and CSV file"},
        "--load-id": {"help": "name of this load; loading again under the same name replaces it"},
    }),
    "export": (export_collection, {
        "collection": {"help": "source, as database.collection"},
        "target": {"help": "the file to write"},
    }),
    "publish": (publish_datasets, {
        f"--{name}": {"required": True, "help": text}
        for name, text in (
            ("ratings", "collection of ratings"), ("tags", "collection of tags"), ("movies", "collection of movies"),
            ("interactions", "CSV file of interactions to write"), ("items", "CSV file of items to write"),
        )
    }),
}


def run_command(argv: list[str]) -> int:
    """Run one command, such as ``import landing travel.airports --folder /data``."""
    parser = argparse.ArgumentParser(prog="docflow", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (action, arguments) in COMMANDS.items():
        own = commands.add_parser(name, help=action.__doc__)
        own.add_argument("--folder", required=True, help="the folder that all other names lie in")
        for argument, options in arguments.items():
            own.add_argument(argument, **options)
    args = parser.parse_args(argv)
    COMMANDS[args.command][0](SparkSession.builder.appName(f"docflow-{args.command}").getOrCreate(), args)
    return 0
