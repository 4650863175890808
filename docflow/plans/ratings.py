"""Rating jobs: export, insert, merge edits, clean, summarize and sessionize.

Ratings are the largest and most skewed collection (one movie holds about a
tenth of the rows, one account about 1%). Every job here aggregates with
map-side partial aggregation (``groupBy``/``agg``, arg-max as max of a
struct) instead of windows over hot keys, and joins to small dimensions
only through size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.functions.ratings import is_finite, is_usable, utc_date_of_epoch
from docflow.operators import collection as coll
from docflow.operators.transforms import apply_mapping, map_records, sized_broadcast
from docflow.plans.recommender import interactions
from docflow.session import ensure_checkpoint_dir, run_dir
from docflow.sinks.files import publish_single_file
from docflow.sources.json_lines import read_json
from docflow.tables import MOVIES, RATING_CHANGES, RATINGS, SCHEMAS, TAGS, USERS, read_table

RATING_FIELDS = ["_id", "userId", "movieId", "rating", "timestamp"]
CONTENT = ["userId", "movieId", "rating", "timestamp"]
SESSION_GAP_SECONDS = 1800
#: Events of an account that one task may sort.
MOST_EVENTS = 1_000_000

# ---------------------------------------------------------------- export/insert


def export_ratings_json(ratings: DataFrame, target_dir: str, file_name: str) -> str:
    """Publish the ratings collection, ``_id`` included, as one JSON Lines file."""
    return publish_single_file(ratings.select(*RATING_FIELDS), target_dir, file_name, fmt="json")


def insert_twice(ratings: DataFrame, collection: str) -> DataFrame:
    """Insert rows without ids, then insert the stored documents again with their ids.

    The first insert gives every row a fresh ``_id``. The second carries ids
    the collection already holds, so it must fail as a whole and commit
    nothing. Returns the collection afterwards.
    """
    spark = ratings.sparkSession
    coll.bulk_insert(ratings.select(*CONTENT), collection)
    again = coll.read_collection(spark, collection).select(*RATING_FIELDS)
    try:
        coll.bulk_insert(again, collection)
    except ValueError:
        pass
    else:
        raise AssertionError("an insert of stored ids was accepted")
    return coll.read_collection(spark, collection).select(*RATING_FIELDS)


# ----------------------------------------------------------------- user function


def label_event_record(record: dict, strict: bool = False) -> dict:
    """A user-written per-record function: add ``EVENT_TYPE`` from ``rating``.

    The rating truncated toward zero at most 2 is a click, else a watch.
    Ratings that are null, NaN or infinite get no label (strict: an error).
    """
    r = record.get("rating")
    try:
        label = "click" if int(r) <= 2 else "watch"
    except (TypeError, ValueError, OverflowError):
        if strict:
            raise
        label = None
    record["EVENT_TYPE"] = label
    return record


def label_with_user_function(ratings: DataFrame) -> DataFrame:
    return map_records(
        ratings.select(*RATING_FIELDS),
        label_event_record,
        SCHEMAS[RATINGS] + ", EVENT_TYPE STRING",
    )


# ---------------------------------------------------------------------- mapping

RATINGS_MAPPING = [
    ("_id", "DOC_ID", "string"),
    ("userId", "USER_ID", "string"),
    ("movieId", "ITEM_ID", "bigint"),
    ("rating", "RATING", "decimal(3,1)"),
    ("timestamp", "EVENT_TIME", "timestamp_seconds"),
]


def mapped_ratings(ratings: DataFrame) -> DataFrame:
    return apply_mapping(ratings, RATINGS_MAPPING)


# ------------------------------------------------------------------ duplicates


def _content_key():
    """Content columns with NaN and -0.0 made canonical so equal content groups."""
    r = F.col("rating")
    canon = F.when(F.isnan(r), F.lit(float("nan"))).otherwise(r + F.lit(0.0))
    return [F.col("userId"), F.col("movieId"), canon.alias("rating"), F.col("timestamp")]


def dedupe_reloaded(ratings: DataFrame) -> DataFrame:
    """One document per identical content: the smallest ``_id`` and the group size."""
    return (
        ratings.select("_id", *_content_key())
        .groupBy("userId", "movieId", "rating", "timestamp")
        .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
        .select("_id", *CONTENT, "copies")
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest finite rating of each movie and the number considered."""
    considered = ratings.where(is_finite("rating") & F.col("timestamp").isNotNull())
    latest = F.max(F.struct("timestamp", "rating", "_id"))
    return (
        considered.groupBy("userId", "movieId")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_ratings"))
        .select("userId", "movieId", "l.rating", "l.timestamp", "n_ratings")
    )


def rerating_report(ratings: DataFrame) -> DataFrame:
    """User-movie pairs whose finite rating changed, with first and latest values."""
    considered = ratings.where(is_finite("rating") & F.col("timestamp").isNotNull())
    return (
        considered.groupBy("userId", "movieId")
        .agg(
            F.min(F.struct("timestamp", "rating")).alias("f"),
            F.max(F.struct("timestamp", "rating", "_id")).alias("l"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct(F.col("rating") + F.lit(0.0)).alias("distinct_values"),
        )
        .where(F.col("distinct_values") >= 2)
        .select(
            "userId",
            "movieId",
            F.col("f.rating").alias("first_rating"),
            F.col("l.rating").alias("last_rating"),
            "n_ratings",
            "distinct_values",
        )
    )


# --------------------------------------------------------------------- upserts


def winning_changes(changes: DataFrame) -> DataFrame:
    """One change per ``_id``: latest ``changed_at``, then greatest rating (null
    lowest), timestamp, userId, movieId."""
    order = [
        F.col("changed_at"),
        F.col("rating").isNotNull(),
        F.col("rating"),
        F.col("timestamp"),
        F.col("userId"),
        F.col("movieId"),
    ]
    return coll.latest_per_key(changes.select(*RATING_FIELDS, "changed_at"), "_id", order)


def merge_rating_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Ratings with changed documents replaced and new documents inserted."""
    winners = winning_changes(changes).select(*RATING_FIELDS)
    return coll.upsert(ratings.select(*RATING_FIELDS), winners, key="_id")


def upsert_rating_changes(ratings: DataFrame, changes: DataFrame, target: str) -> dict:
    """Write the merged collection to ``target``; report replaced and inserted counts."""
    winners = winning_changes(changes).select("_id")
    keys = ratings.select("_id")
    replaced = winners.join(keys, "_id", "left_semi").count()
    inserted = winners.join(keys, "_id", "left_anti").count()
    merge_rating_changes(ratings, changes).write.mode("errorifexists").parquet(target)
    return {"path": target, "replaced": replaced, "inserted": inserted}


def rating_changes_audit(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """For each document the edits touch: stored values, winning values, what changed.

    One row per ``_id`` with a winning change: ``action`` is ``replace`` when
    the document exists (old values given) and ``insert`` otherwise. Lets an
    upsert be reviewed before the merged collection is published.
    """
    w = winning_changes(changes).select(
        "_id", *[F.col(c).alias(f"new_{c}") for c in CONTENT], F.col("changed_at")
    )
    old = ratings.select("_id", *[F.col(c).alias(f"old_{c}") for c in CONTENT])
    joined = w.join(old, "_id", "left")
    exists = F.col("old_userId").isNotNull() | F.col("old_movieId").isNotNull()
    changed = [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in CONTENT]
    return joined.select(
        "_id",
        F.when(exists, F.lit("replace")).otherwise(F.lit("insert")).alias("action"),
        *[F.col(f"old_{c}") for c in CONTENT],
        *[F.col(f"new_{c}") for c in CONTENT],
        F.when(exists, changed[2]).alias("rating_changed"),
        "changed_at",
    )


# ------------------------------------------------------------------ validation

REASONS = ("null_rating", "out_of_range", "not_half_step", "null_timestamp", "unknown_movie", "unknown_user")


def rating_reasons(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating with the first failing check, or null when all pass."""
    movie_keys = sized_broadcast(movies.select("movieId").distinct().withColumn("_m", F.lit(True)))
    user_keys = sized_broadcast(
        users.select(F.col("USER_ID").alias("userId")).distinct().withColumn("_u", F.lit(True))
    )
    r = F.col("rating")
    checked = ratings.join(movie_keys, "movieId", "left").join(user_keys, "userId", "left")
    reason = (
        F.when(r.isNull() | F.isnan(r), F.lit("null_rating"))
        .when((r < F.lit(0.5)) | (r > F.lit(5.0)), F.lit("out_of_range"))
        .when(F.floor(r * F.lit(2.0)) != r * F.lit(2.0), F.lit("not_half_step"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("_m").isNull(), F.lit("unknown_movie"))
        .when(F.col("_u").isNull(), F.lit("unknown_user"))
    )
    return checked.select(*RATING_FIELDS, reason.alias("reason"))


def split_valid_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame, clean: str, quarantine: str) -> DataFrame:
    """Write valid rows to ``clean`` and failing rows with their reason to ``quarantine``."""
    spark, checked = ratings.sparkSession, rating_reasons(ratings, movies, users)
    failed = F.col("reason").isNotNull()
    checked.where(~failed).drop("reason").write.mode("errorifexists").parquet(clean)
    checked.where(failed).write.mode("errorifexists").parquet(quarantine)
    valid = spark.read.parquet(clean).select("_id", F.lit(None).cast("string").alias("reason"))
    return valid.unionByName(spark.read.parquet(quarantine).select("_id", "reason"))


def orphan_report(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings pointing at an unknown movie or user, per kind."""
    movie_orphans = ratings.join(sized_broadcast(movies.select("movieId").distinct()), "movieId", "left_anti")
    user_orphans = ratings.join(
        sized_broadcast(users.select(F.col("USER_ID").alias("userId")).distinct()), "userId", "left_anti"
    )
    m = movie_orphans.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movieId").alias("distinct_keys"))
    u = user_orphans.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("distinct_keys"))
    return m.select(F.lit("movie").alias("kind"), "*").unionByName(u.select(F.lit("user").alias("kind"), "*"))


# -------------------------------------------------------------------- summaries


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    r = F.col("rating")
    usable = is_usable(r)
    finite = is_finite(r)
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.when(usable, F.lit(1))).alias("usable"),
        F.avg(F.when(usable, r)).alias("avg_rating"),
        F.count(F.when(finite & (r < F.lit(3.0)), F.lit(1))).alias("clicks"),
        F.count(F.when(finite & (r >= F.lit(3.0)), F.lit(1))).alias("watches"),
        F.count_distinct("userId").alias("raters"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NaN and null one group each) and their share.

    One pass over the ratings: the histogram (one row per distinct value) is
    checkpointed and the total is summed from it.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    canon = F.when(F.isnan("rating"), F.lit(float("nan"))).otherwise(F.col("rating") + F.lit(0.0))
    hist = ratings.groupBy(canon.alias("rating")).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    total = hist.agg(F.sum("rows")).first()[0] or 0
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return hist.withColumn("share", share)


def _activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    return ratings.select("userId", "movieId", "timestamp", F.lit("r").alias("src")).unionByName(
        tags.select("userId", "movieId", "timestamp", F.lit("t").alias("src"))
    )


def user_activity_summary(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    act = _activity(ratings, tags)
    is_r = F.col("src") == F.lit("r")
    return act.groupBy("userId").agg(
        F.count(F.when(is_r, F.lit(1))).alias("n_ratings"),
        F.count(F.when(~is_r, F.lit(1))).alias("n_tags"),
        F.count_distinct(F.when(is_r, F.col("movieId"))).alias("movies_rated"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def daily_active_users(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct active users per UTC day over ratings and tags, and per source."""
    act = _activity(ratings, tags).where(F.col("timestamp").isNotNull())
    per_user_day = act.groupBy(utc_date_of_epoch("timestamp").alias("day"), "userId").agg(
        F.max(F.when(F.col("src") == "r", 1).otherwise(0)).alias("rated"),
        F.max(F.when(F.col("src") == "t", 1).otherwise(0)).alias("tagged"),
    )
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("rated").cast("bigint").alias("raters"),
        F.sum("tagged").cast("bigint").alias("taggers"),
    )


def approx_daily_active_users(ratings: DataFrame, tags: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct active users per day.

    Each task builds one sketch per day and only sketches are shuffled, so
    the cost does not grow with the number of distinct users; with lg_k = 14
    the relative standard error is below 1%.
    """
    act = _activity(ratings, tags).where(F.col("timestamp").isNotNull())
    return act.groupBy(utc_date_of_epoch("timestamp").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("est_active_users")
    )


def monthly_interactions(ratings: DataFrame) -> DataFrame:
    i = interactions(ratings).where(F.col("TIMESTAMP").isNotNull() & F.col("EVENT_TYPE").isNotNull())
    month = F.trunc(utc_date_of_epoch("TIMESTAMP"), "month")
    return i.groupBy(month.alias("month"), "EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_distinct("USER_ID").alias("users")
    )


# ------------------------------------------------------------------- sessions


def _per_session(events: DataFrame) -> DataFrame:
    return events.groupBy("userId", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("movieId").alias("movies"),
    )


def sessionize(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS, bucket_seconds: int = 86400, most_events: int = MOST_EVENTS) -> DataFrame:
    """Sessions of each user's rating activity split by more than ``gap`` seconds.

    Events are shuffled once, by user. Only accounts with more than ``most_events``
    are cut into time buckets of ``bucket_seconds``, so that none of them becomes
    one task; the result is the same.
    """
    ev = ratings.where(F.col("timestamp").isNotNull() & F.col("userId").isNotNull()).select("userId", "movieId", "timestamp")
    # At most one row for so many events.
    busy = [r[0] for r in ev.groupBy("userId").count().where(F.col("count") > most_events).select("userId").collect()]
    by_time = Window.partitionBy("userId").orderBy("timestamp")
    previous = F.lag("timestamp").over(by_time)
    start = F.when(previous.isNull() | (F.col("timestamp") - previous > gap), F.col("timestamp"))
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usual = ev.where(~F.col("userId").isin(busy)) if busy else ev
    sessions = _per_session(usual.withColumn("start", start).withColumn("session_start", F.max("start").over(upto)))
    return sessions.unionByName(_bucketed_sessions(ev.where(F.col("userId").isin(busy)), gap, bucket_seconds)) if busy else sessions


def _bucketed_sessions(ev: DataFrame, gap: int, bucket_seconds: int) -> DataFrame:
    """Sessions of very active accounts.

    Windows run per (user, time bucket): a small per-(user, bucket) table carries
    each bucket's last event time and last session start across bucket boundaries.
    """
    times = ev.groupBy("userId", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    times = times.withColumn("day", F.floor(F.col("timestamp") / F.lit(bucket_seconds)))
    days = times.groupBy("userId", "day").agg(F.max("timestamp").alias("day_last"))
    by_day = Window.partitionBy("userId").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))
    in_day = Window.partitionBy("userId", "day").orderBy("timestamp")
    t = times.join(days.select("userId", "day", "prev_day_last"), ["userId", "day"])
    prev = F.coalesce(F.lag("timestamp").over(in_day), F.col("prev_day_last"))
    t = t.withColumn("starts", prev.isNull() | (F.col("timestamp") - prev > F.lit(gap)))
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("start_in_day", F.max(F.when(F.col("starts"), F.col("timestamp"))).over(upto))
    # The last session start of each day, carried to later days without a start.
    day_starts = t.groupBy("userId", "day").agg(F.max(F.when(F.col("starts"), F.col("timestamp"))).alias("ds"))
    carried = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("carry", F.last("ds", ignorenulls=True).over(carried))
    t = t.join(day_starts.select("userId", "day", "carry"), ["userId", "day"])
    t = t.select("userId", "timestamp", F.coalesce("start_in_day", "carry").alias("session_start"))
    return _per_session(ev.join(t, ["userId", "timestamp"]))


# ------------------------------------------------------------ partitioned export


def export_interactions_partitioned(ratings: DataFrame, target: str) -> DataFrame:
    """Write interactions in year/event-type folders, replacing the target; read back."""
    i = interactions(ratings).withColumn("year", F.year(utc_date_of_epoch("TIMESTAMP")))
    # Cluster rows by folder so each folder gets few files; adaptive execution
    # splits a large year across tasks instead of sending it to one.
    clustered = i.hint("rebalance", "year", "EVENT_TYPE")
    clustered.write.mode("overwrite").partitionBy("year", "EVENT_TYPE").parquet(target)
    back = ratings.sparkSession.read.parquet(target)
    return back.select("ITEM_ID", "TIMESTAMP", "USER_ID", "EVENT_TYPE", F.col("year").cast("int"))


# --------------------------------------------------------------- jobs on folder


def export_ratings_named_json_job(spark: SparkSession, root: str) -> DataFrame:
    path = export_ratings_json(read_table(spark, root, RATINGS), run_dir(spark, "ratings-json"), "ratings.json")
    return read_json(spark, path, schema=SCHEMAS[RATINGS])


def bulk_insert_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    collection = run_dir(spark, "collections") + "/db/ratings"
    return insert_twice(read_table(spark, root, RATINGS), collection)


def label_ratings_user_function_job(spark: SparkSession, root: str) -> DataFrame:
    return label_with_user_function(read_table(spark, root, RATINGS))


def apply_mapping_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return mapped_ratings(read_table(spark, root, RATINGS))


def dedupe_reloaded_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_reloaded(read_table(spark, root, RATINGS))


def current_rating_per_user_movie_job(spark: SparkSession, root: str) -> DataFrame:
    return current_ratings(read_table(spark, root, RATINGS))


def rerating_report_job(spark: SparkSession, root: str) -> DataFrame:
    return rerating_report(read_table(spark, root, RATINGS))


def upsert_rating_changes_job(spark: SparkSession, root: str) -> DataFrame:
    target = run_dir(spark, "ratings-merged")
    upsert_rating_changes(read_table(spark, root, RATINGS), read_table(spark, root, RATING_CHANGES), target)
    return spark.read.parquet(target)


def rating_changes_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_changes_audit(read_table(spark, root, RATINGS), read_table(spark, root, RATING_CHANGES))


def validate_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "validate-ratings")
    return split_valid_ratings(
        read_table(spark, root, RATINGS),
        read_table(spark, root, MOVIES),
        read_table(spark, root, USERS),
        f"{work}/clean",
        f"{work}/quarantine",
    )


def orphan_ratings_report_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_report(read_table(spark, root, RATINGS), read_table(spark, root, MOVIES), read_table(spark, root, USERS))


def movie_rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return movie_rating_summary(read_table(spark, root, RATINGS))


def rating_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_distribution(read_table(spark, root, RATINGS))


def user_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_summary(read_table(spark, root, RATINGS), read_table(spark, root, TAGS))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(read_table(spark, root, RATINGS), read_table(spark, root, TAGS))


def approx_daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(read_table(spark, root, RATINGS), read_table(spark, root, TAGS))


def monthly_interactions_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_interactions(read_table(spark, root, RATINGS))


def sessionize_user_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return sessionize(read_table(spark, root, RATINGS))


def export_interactions_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    return export_interactions_partitioned(read_table(spark, root, RATINGS), run_dir(spark, "interactions-by-year"))


# ------------------------------------------------------- what each job returns, as DuckDB SQL

_FINITE = "(rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating))"
_USABLE = f"({_FINITE} AND rating BETWEEN 0.5 AND 5.0)"

RATINGS_SQL = "SELECT _id, userId, movieId, rating, timestamp FROM ratings"

LABEL_RATINGS_SQL = f"""
SELECT _id, userId, movieId, rating, timestamp,
       CASE WHEN NOT {_FINITE} THEN NULL WHEN rating < 3 THEN 'click' ELSE 'watch' END AS EVENT_TYPE
FROM ratings
"""

APPLY_MAPPING_RATINGS_SQL = """
SELECT _id AS DOC_ID, CAST(userId AS VARCHAR) AS USER_ID, movieId AS ITEM_ID,
       CASE WHEN isnan(rating) OR isinf(rating) THEN NULL ELSE TRY_CAST(rating AS DECIMAL(3,1)) END AS RATING,
       make_timestamp(timestamp * 1000000) AS EVENT_TIME
FROM ratings
"""

DEDUPE_RELOADED_RATINGS_SQL = """
SELECT min(_id) AS _id, userId, movieId, rating, timestamp, count(*) AS copies
FROM ratings GROUP BY userId, movieId, rating, timestamp
"""

CURRENT_RATING_SQL = f"""
SELECT userId, movieId, rating, timestamp, n_ratings FROM (
  SELECT userId, movieId, rating, timestamp,
         count(*) OVER (PARTITION BY userId, movieId) AS n_ratings,
         row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC, _id DESC) AS rn
  FROM ratings WHERE {_FINITE} AND timestamp IS NOT NULL)
WHERE rn = 1
"""

RERATING_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ratings WHERE {_FINITE} AND timestamp IS NOT NULL),
w AS (
  SELECT userId, movieId, rating,
         row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp, rating) AS fr,
         row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC, _id DESC) AS lr
  FROM c)
SELECT g.userId, g.movieId, f.rating AS first_rating, l.rating AS last_rating, g.n_ratings, g.distinct_values
FROM (SELECT userId, movieId, count(*) AS n_ratings, count(DISTINCT rating) AS distinct_values
      FROM c GROUP BY userId, movieId HAVING count(DISTINCT rating) >= 2) g
JOIN w f ON f.userId = g.userId AND f.movieId = g.movieId AND f.fr = 1
JOIN w l ON l.userId = g.userId AND l.movieId = g.movieId AND l.lr = 1
"""

UPSERT_RATING_CHANGES_SQL = """
WITH w AS (
  SELECT _id, userId, movieId, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, rating DESC NULLS LAST,
                                 timestamp DESC, userId DESC, movieId DESC) AS rn
    FROM rating_changes) WHERE rn = 1)
SELECT _id, userId, movieId, rating, timestamp FROM ratings WHERE _id NOT IN (SELECT _id FROM w)
UNION ALL SELECT * FROM w
"""

VALIDATE_RATINGS_SQL = """
SELECT _id,
  CASE WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
       WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range'
       WHEN floor(rating * 2) <> rating * 2 THEN 'not_half_step'
       WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie'
       WHEN userId NOT IN (SELECT USER_ID FROM users) THEN 'unknown_user'
  END AS reason
FROM ratings
"""

ORPHAN_RATINGS_REPORT_SQL = """
SELECT 'movie' AS kind, count(*) AS rows, count(DISTINCT movieId) AS distinct_keys
FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)
UNION ALL
SELECT 'user', count(*), count(DISTINCT userId)
FROM ratings WHERE userId NOT IN (SELECT USER_ID FROM users)
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movieId, count(*) AS n_ratings, count(*) FILTER (WHERE {_USABLE}) AS usable,
       avg(rating) FILTER (WHERE {_USABLE}) AS avg_rating,
       count(*) FILTER (WHERE {_FINITE} AND rating < 3) AS clicks,
       count(*) FILTER (WHERE {_FINITE} AND rating >= 3) AS watches,
       count(DISTINCT userId) AS raters
FROM ratings GROUP BY movieId
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH a AS (SELECT userId, movieId, timestamp, 'r' AS src FROM ratings
           UNION ALL SELECT userId, movieId, timestamp, 't' FROM tags)
SELECT userId, count(*) FILTER (WHERE src = 'r') AS n_ratings, count(*) FILTER (WHERE src = 't') AS n_tags,
       count(DISTINCT movieId) FILTER (WHERE src = 'r') AS movies_rated,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM a GROUP BY userId
"""

DAILY_ACTIVE_USERS_SQL = """
WITH a AS (SELECT userId, timestamp, 'r' AS src FROM ratings
           UNION ALL SELECT userId, timestamp, 't' FROM tags)
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE src = 'r') AS raters,
       count(DISTINCT userId) FILTER (WHERE src = 't') AS taggers
FROM a WHERE timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_INTERACTIONS_SQL = f"""
SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER))::DATE AS month,
       CASE WHEN rating < 3 THEN 'click' ELSE 'watch' END AS EVENT_TYPE,
       count(*) AS interactions, count(DISTINCT userId) AS users
FROM ratings WHERE timestamp IS NOT NULL AND {_FINITE}
GROUP BY 1, 2
"""

SESSIONIZE_SQL = """
WITH e AS (SELECT userId, movieId, timestamp FROM ratings WHERE timestamp IS NOT NULL),
g AS (SELECT *, lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS events, count(DISTINCT movieId) AS movies
FROM s GROUP BY userId, sid
"""

EXPORT_INTERACTIONS_PARTITIONED_SQL = """
SELECT movieId AS ITEM_ID, timestamp AS TIMESTAMP, userId AS USER_ID,
       CASE WHEN rating IS NULL OR isnan(rating) OR isinf(rating) THEN NULL
            WHEN rating < 3 THEN 'click' ELSE 'watch' END AS EVENT_TYPE,
       CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER) AS year
FROM ratings
"""

RATING_CHANGES_AUDIT_SQL = """
WITH w AS (
  SELECT _id, userId, movieId, rating, timestamp, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, rating DESC NULLS LAST,
                                 timestamp DESC, userId DESC, movieId DESC) AS rn
    FROM rating_changes) WHERE rn = 1)
SELECT w._id, CASE WHEN r._id IS NOT NULL THEN 'replace' ELSE 'insert' END AS action,
       r.userId AS old_userId, r.movieId AS old_movieId, r.rating AS old_rating, r.timestamp AS old_timestamp,
       w.userId AS new_userId, w.movieId AS new_movieId, w.rating AS new_rating, w.timestamp AS new_timestamp,
       CASE WHEN r._id IS NOT NULL THEN r.rating IS DISTINCT FROM w.rating END AS rating_changed,
       w.changed_at
FROM w LEFT JOIN ratings r ON r._id = w._id
"""
