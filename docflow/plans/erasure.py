"""Erase closed accounts from every place that holds copies of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators import collection as coll
from docflow.operators.transforms import sized_broadcast
from docflow.session import ensure_checkpoint_dir
from docflow.sinks.files import publish_single_file
from docflow.sources.csv_files import read_csv_text


def erase_from_csv(spark: SparkSession, path: str, column: str, accounts: DataFrame) -> int:
    """Publish a CSV file anew without the rows of these accounts; return the number of rows erased.

    All other rows keep their text. The new file takes the old one's place in one step, so an
    interruption leaves either of them whole.
    """
    rows = read_csv_text(spark, path)
    named = sized_broadcast(accounts.toDF("_account").distinct())
    own = F.col(column).try_cast("bigint") == F.col("_account")
    erased = rows.join(named, own, "left_semi").count()
    if erased:
        folder, name = path.rsplit("/", 1)
        publish_single_file(rows.join(named, own, "left_anti"), folder, name)
    return erased


def erase_accounts(accounts: DataFrame, collections: dict[str, str], files: dict[str, str]) -> DataFrame:
    """Erase accounts from document collections and published CSV files, and report on each place.

    ``accounts`` has one column of account ids. ``collections`` and ``files`` map paths to the field
    that holds a row's account. Rows without an account stay. The report is read back from what
    is stored afterwards: rows kept and erased, and accounts left.

    After an interruption run it again with the same accounts. Keep their list until then outside
    the collections, since the erased ones can't be found there any more.
    """
    spark = accounts.sparkSession
    ensure_checkpoint_dir(spark)
    accounts = accounts.distinct().checkpoint()
    report = []
    for places, erase, read in ((collections, coll.erase_documents, coll.read_collection), (files, erase_from_csv, read_csv_text)):
        for path, column in places.items():
            erased = erase(spark, path, column, accounts)
            kept, left = read(spark, path).agg(F.count("*"), F.count_distinct(column)).first()
            report.append((path.rstrip("/").rsplit("/", 1)[-1], kept, erased, left))
    return spark.createDataFrame(report, "place STRING, kept BIGINT, erased BIGINT, accounts BIGINT")
