"""Movie catalogue jobs: scan, serialize, CSV and JDBC I/O, links, conflicts.

The movie catalogue is bounded (it stops growing at the base size), so joins
against it broadcast after a size check; everything else is a scan or a
shuffle on ``movieId``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docflow.functions.text import strip_space
from docflow.operators import collection as coll
from docflow.operators.documents import rows_to_documents
from docflow.operators.transforms import sized_broadcast
from docflow.session import run_dir
from docflow.sinks.files import write_csv
from docflow.sources.csv_files import csv_columns, read_csv_text, read_csv_typed, typed_columns
from docflow.sources.csv_records import parse_records, read_records
from docflow.sources.jdbc import read_jdbc_ranges
from docflow.tables import LINKS, MOVIES, RATINGS, SCHEMAS, TAGS, read_table, table_path

MOVIE_FIELDS = ["_id", "movieId", "title", "genres"]
NO_GENRES = "(no genres listed)"

# ------------------------------------------------------------------- scanning


def scan_movies(spark: SparkSession, path: str) -> DataFrame:
    """Every stored movies document with its ``_id`` and all fields."""
    return coll.read_collection(spark, path).select(*MOVIE_FIELDS)


def movies_as_documents(movies: DataFrame) -> DataFrame:
    """``_id`` and a JSON object text holding movieId, title and genres."""
    return rows_to_documents(movies.select(*MOVIE_FIELDS), id_col="_id", doc_col="doc")


def csv_round_trip(movies: DataFrame, folder: str) -> DataFrame:
    """Write movies as CSV part files with a header and read them back."""
    write_csv(movies.select(*MOVIE_FIELDS), folder)
    texts = read_csv_text(movies.sparkSession, folder)
    return texts.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(SCHEMAS[MOVIES])))


# ---------------------------------------------------------------------- links


def movies_with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per movies document with its external ids (null when unlinked)."""
    l = sized_broadcast(links.select("movieId", "imdbId", "tmdbId"))
    return movies.select("_id", "movieId", "title").join(l, "movieId", "left").select(
        "_id",
        "movieId",
        "title",
        "imdbId",
        F.col("imdbId").try_cast("bigint").alias("imdb_number"),
        "tmdbId",
    )


# ------------------------------------------------------------------ conflicts


def movie_key_conflicts(movies: DataFrame) -> DataFrame:
    """movieIds stored in more than one document and whether those disagree."""
    content = F.struct(F.col("title"), F.col("genres"))
    return (
        movies.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("title").alias("distinct_titles"),
            F.count_distinct(F.to_json(content)).alias("_variants"),
            F.array_sort(F.collect_list("_id")).alias("ids"),
        )
        .where(F.col("documents") >= 2)
        .select("movieId", "documents", "distinct_titles", (F.col("_variants") > 1).alias("conflicting"), "ids")
    )


# --------------------------------------------------------------------- genres


def movie_genres_exploded(movies: DataFrame) -> DataFrame:
    """One row per (document, genre); empty pieces and the no-genre marker give none."""
    pieces = F.array_distinct(F.split(F.col("genres"), r"\|"))
    return (
        movies.select("_id", "movieId", F.explode(pieces).alias("genre"))
        .where((F.col("genre") != F.lit("")) & (F.col("genre") != F.lit(NO_GENRES)))
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre) over all documents of each movie (catalogue-sized)."""
    return movie_genres_exploded(movies).select("movieId", "genre").distinct()


_YEAR_TITLE = r"(?s)^(.*?)\s*\(([0-9]{4})\)$"


def movie_release_year(movies: DataFrame) -> DataFrame:
    """Split each title into a clean title and the year in trailing parentheses."""
    t = strip_space(F.col("title"))
    has_year = t.rlike(_YEAR_TITLE)
    return movies.select(
        "_id",
        "movieId",
        F.when(has_year, strip_space(F.regexp_extract(t, _YEAR_TITLE, 1))).otherwise(t).alias("clean_title"),
        F.when(has_year, F.regexp_extract(t, _YEAR_TITLE, 2).cast("int")).alias("year"),
    )


def untagged_movies(movies: DataFrame, tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies no tag mentions, with their documents and ratings count."""
    docs = movies.groupBy("movieId").agg(F.count(F.lit(1)).alias("documents"))
    untagged = docs.join(tags.select("movieId").distinct(), "movieId", "left_anti")
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))
    return untagged.join(counts, "movieId", "left").select(
        "movieId", "documents", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings")
    )


# -------------------------------------------------------------- CSV loading

LOADED_COLLECTIONS = ("movies", "ratings", "tags", "links")


def load_csv_collections(spark: SparkSession, csv_paths: dict[str, str], root: str, database: str) -> dict[str, str]:
    """Load each named CSV file into a collection of the same name, one document per line."""
    out = {}
    for name, path in csv_paths.items():
        target = coll.collection_path(root, database, name)
        coll.append_documents(read_csv_typed(spark, path), target)
        out[name] = target
    return out


def load_csv_records(spark: SparkSession, path: str, collection: str, quarantine: str, strict: bool = False) -> dict[str, int]:
    """Load one CSV file, whose fields may hold line breaks, into a collection; count loaded and quarantined records.

    Malformed records go to the Parquet folder ``quarantine`` with their full text; with ``strict``
    the first one fails the load instead, and nothing is loaded.
    """
    staged = run_dir(spark, "csv-records")
    read_records(spark, path).write.parquet(staged)
    records, load_id = spark.read.schema("text STRING").parquet(staged), coll.new_load_id()
    loaded, malformed = parse_records(records, csv_columns(spark, path), strict)
    coll.append_documents(typed_columns(loaded), collection, load_id=load_id)
    if not strict:
        malformed.withColumn(coll.LOAD_ID, F.lit(load_id)).write.mode("append").partitionBy(coll.LOAD_ID).parquet(quarantine)
    return {"loaded": coll.read_load(spark, collection, load_id).count(), "quarantined": 0 if strict else malformed.count()}


def load_report(spark: SparkSession, sources: dict[str, DataFrame], collections: dict[str, str]) -> DataFrame:
    """Per collection: documents, distinct ids, and whether every text field survived."""
    rows = []
    for name, src in sources.items():
        loaded = coll.read_collection(spark, collections[name])
        ids = coll.dealt_by_id(loaded.select(coll.ID)).groupBy(coll.ID).count()
        counts = ids.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(coll.ID).alias("ids")).first()
        text_cols = [
            f.name for f in loaded.schema.fields
            if f.name in src.columns and f.dataType.simpleString() == "string" and f.name != coll.ID
        ]
        expected = src.select(*[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in text_cols])
        got = loaded.select(*text_cols)
        equal = True
        if text_cols:
            counts_r = coll.reconcile(expected, got, text_cols)
            equal = counts_r["missing_rows"] == 0 and counts_r["extra_rows"] == 0
        rows.append((name, counts["n"], counts["ids"], equal))
    return spark.createDataFrame(rows, "collection STRING, row_count BIGINT, id_count BIGINT, text_equal BOOLEAN")


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Links from CSV with the loader's inferred types."""
    return read_csv_typed(spark, path).select("movieId", "imdbId", "tmdbId")


def read_links_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int = 4, properties=None) -> DataFrame:
    """Links from a relational table, read in parallel ranges of movieId."""
    df = read_jdbc_ranges(spark, url, table, "movieId", num_partitions, properties)
    names = {c.lower(): c for c in df.columns}
    return df.select(
        F.col(names["movieid"]).cast("bigint").alias("movieId"),
        F.col(names["imdbid"]).cast("string").alias("imdbId"),
        F.col(names["tmdbid"]).cast("bigint").alias("tmdbId"),
    )


# ------------------------------------------------------------------- catalog


def register_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Persist each table in the catalog under its name; describe them read back by name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    for name, df in tables.items():
        back = spark.table(f"{database}.{name}")
        same = coll.same_multiset(back, df)
        rows.append((name, back.count(), len(back.columns), ",".join(back.columns), same))
    return spark.createDataFrame(
        rows, "table_name STRING, row_count BIGINT, column_count INT, columns STRING, same_rows BOOLEAN"
    )


# --------------------------------------------------------- jobs over a folder


def scan_collection_with_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_movies(spark, table_path(root, MOVIES))


def movies_as_json_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_as_documents(read_table(spark, root, MOVIES))


def csv_round_trip_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_round_trip(read_table(spark, root, MOVIES), run_dir(spark, "movies-csv"))


def movies_with_links_job(spark: SparkSession, root: str) -> DataFrame:
    return movies_with_links(read_table(spark, root, MOVIES), read_table(spark, root, LINKS))


def movie_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_key_conflicts(read_table(spark, root, MOVIES))


def movie_genres_exploded_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_genres_exploded(read_table(spark, root, MOVIES))


def movie_release_year_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_release_year(read_table(spark, root, MOVIES))


def untagged_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return untagged_movies(read_table(spark, root, MOVIES), read_table(spark, root, TAGS), read_table(spark, root, RATINGS))


def register_catalog_tables_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: read_table(spark, root, n) for n in (MOVIES, RATINGS, TAGS)}
    return register_tables(spark, tables, "recommender", run_dir(spark, "catalog") + "/recommender.db")


# ------------------------------------------------------- what each job returns, as DuckDB SQL

SCAN_MOVIES_SQL = "SELECT _id, movieId, title, genres FROM movies"

MOVIES_WITH_LINKS_SQL = """
SELECT m._id, m.movieId, m.title, l.imdbId, TRY_CAST(l.imdbId AS BIGINT) AS imdb_number, l.tmdbId
FROM movies m LEFT JOIN links l ON m.movieId = l.movieId
"""

MOVIE_KEY_CONFLICTS_SQL = """
SELECT movieId, count(*) AS documents, count(DISTINCT title) AS distinct_titles,
       count(DISTINCT to_json(struct_pack(title := title, genres := genres))) > 1 AS conflicting,
       list_sort(list(_id)) AS ids
FROM movies GROUP BY movieId HAVING count(*) >= 2
"""

MOVIE_GENRES_EXPLODED_SQL = """
SELECT DISTINCT _id, movieId, g AS genre
FROM (SELECT _id, movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
WHERE g <> '' AND g <> '(no genres listed)'
"""

MOVIE_RELEASE_YEAR_SQL = """
WITH t AS (SELECT _id, movieId, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS t FROM movies)
SELECT _id, movieId,
       CASE WHEN regexp_full_match(t, '(?s)(.*?)\\s*\\([0-9]{4}\\)')
            THEN regexp_replace(regexp_extract(t, '(?s)^(.*?)\\s*\\([0-9]{4}\\)$', 1), '^\\s+|\\s+$', '', 'g')
            ELSE t END AS clean_title,
       CASE WHEN regexp_full_match(t, '(?s)(.*?)\\s*\\([0-9]{4}\\)')
            THEN CAST(regexp_extract(t, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS year
FROM t
"""

UNTAGGED_MOVIES_SQL = """
SELECT m.movieId, count(*) AS documents,
       coalesce((SELECT count(*) FROM ratings r WHERE r.movieId = m.movieId), 0) AS n_ratings
FROM movies m
WHERE m.movieId NOT IN (SELECT movieId FROM tags)
GROUP BY m.movieId
"""

LINKS_TYPED_SQL = "SELECT movieId, CAST(imdbId AS BIGINT) AS imdbId, tmdbId FROM links"
LINKS_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
