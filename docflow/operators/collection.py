"""Document collections stored as Parquet folders, one partition per load.

A collection lives at ``<root>/<name>`` with one sub-folder per load id
(``load_id=<id>``). Appending under a new load id adds a partition; appending
under an existing load id replaces only that partition (dynamic partition
overwrite), so a retried load never duplicates documents. Every document has
a unique ``_id``: stored ids are kept, missing ones are assigned at write time
and read back from storage rather than recomputed.

The same calls work against another store by passing its Spark format and
options; the Parquet layout is the default.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from docflow.operators.transforms import sized_broadcast
from docflow.session import hadoop_fs, path_exists

LOAD_ID = "load_id"
ID = "_id"


def collection_path(root: str, database: str, name: str) -> str:
    return f"{root.rstrip('/')}/{database}/{name}"


def new_load_id() -> str:
    return uuid.uuid4().hex[:16]


def generated_id(load_id: str) -> Column:
    """A document id unique within a load: the load id plus a row id.

    The row id needs no shuffle. It depends on the partitioning, which is why
    ids are assigned once, at write time, and then read back.
    """
    return F.concat(F.lit(load_id), F.lit("-"), F.monotonically_increasing_id().cast("string"))


def assign_document_ids(df: DataFrame, load_id: str) -> DataFrame:
    """Give every document without an ``_id`` a new unique one.

    Identical documents get distinct ids; the id is neither a content hash
    nor a business key.
    """
    if ID in df.columns:
        return df.withColumn(ID, F.coalesce(F.col(ID).cast("string"), generated_id(load_id)))
    return df.select(generated_id(load_id).alias(ID), *df.columns)


SCHEMA_FILE = "_schema.json"


def _schema_file(path: str) -> str:
    return f"{path.rstrip('/')}/{SCHEMA_FILE}"


def _read_schema_file(spark: SparkSession, path: str) -> StructType | None:
    fs, p = hadoop_fs(spark, _schema_file(path))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text))


def _write_schema_file(spark: SparkSession, path: str, schema: StructType) -> None:
    """Record the collection's merged field types (small file, replaced by rename)."""
    fs, target = hadoop_fs(spark, _schema_file(path))
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_schema.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(schema.json().encode("utf-8")))
    finally:
        out.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, target, opts)


def _merged(stored: StructType | None, incoming: StructType) -> StructType:
    fields = list(stored.fields) if stored else []
    have = {f.name.lower() for f in fields}
    for f in incoming.fields:
        if f.name.lower() not in have and f.name != LOAD_ID:
            fields.append(StructField(f.name, f.dataType, True))
    return StructType(fields)


def read_collection(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Every stored document, with ``_id`` and all fields.

    A Parquet collection written by ``append_documents`` records its merged
    schema, so reading it needs no footer scan; other Parquet folders are
    read with schema merging.
    """
    if fmt == "parquet":
        schema = _read_schema_file(spark, path)
        if schema is not None:
            # Load ids are text, whatever they look like.
            return spark.read.options(**(options or {})).schema(schema.add(LOAD_ID, StringType())).parquet(path)
    opts = {"mergeSchema": "true"} if fmt == "parquet" else {}
    opts.update(options or {})
    return spark.read.format(fmt).options(**opts).load(path)


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    if not path_exists(spark, path):
        return None
    recorded = _read_schema_file(spark, path)
    if recorded is not None:
        return recorded
    return read_collection(spark, path).schema


def check_field_types(incoming: StructType, stored: StructType | None) -> None:
    """Reject a load whose field types conflict with the stored ones.

    New fields are allowed (the schema widens); a field whose type differs
    from the stored type is an error.
    """
    if stored is None:
        return
    have = {f.name.lower(): f.dataType for f in stored.fields}
    for f in incoming.fields:
        old = have.get(f.name.lower())
        if old is not None and f.name != LOAD_ID and not _same_type(old, f.dataType):
            raise TypeError(
                f"field {f.name!r} is {f.dataType.simpleString()} but the collection stores "
                f"{old.simpleString()}"
            )


def _same_type(a, b) -> bool:
    return a.simpleString() == b.simpleString()


#: Formats that keep a collection as files, one folder per load.
FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}


def append_documents(
    df: DataFrame,
    path: str,
    load_id: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    replace: bool = True,
) -> str:
    """Append documents to the collection at ``path`` under ``load_id``.

    Returns the load id. A new id appends; a reused id replaces only the
    documents of that earlier load. Field types are checked first.

    A document that carries an ``_id`` replaces the stored document with that ``_id``, so an
    exported collection can be loaded again. Of several in one load one is kept. Callers that
    know all carried ids to be new can skip the search for them with ``replace=False``.

    That holds for file formats. A connector (such as ``jdbc``) only appends, so
    a load that is retried there must first be removed from the store.
    """
    spark = df.sparkSession
    load_id = load_id or new_load_id()
    stored = stored_schema(spark, path) if fmt == "parquet" else None
    check_field_types(df.schema, stored)
    docs = assign_document_ids(df.drop(LOAD_ID), load_id).withColumn(LOAD_ID, F.lit(load_id))
    if fmt not in FILE_FORMATS:
        docs.write.format(fmt).options(**(options or {})).mode("append").save(path)
        return load_id
    (
        docs.write.format(fmt)
        .options(**(options or {}))
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(LOAD_ID)
        .save(path)
    )
    if fmt == "parquet":
        _write_schema_file(spark, path, _merged(stored, docs.drop(LOAD_ID).schema))
        if replace and ID in df.columns:
            _drop_replaced(spark, path, load_id)
    return load_id


def _drop_replaced(spark: SparkSession, path: str, load_id: str) -> None:
    """Rewrite the loads that hold an older document under an ``_id`` which this load carried.

    Only ids are compared first, so loads without such documents aren't touched. A load that is
    retried after a failure in here finishes the work.
    """
    own = read_load(spark, path, load_id)
    carried = own.select(ID).where(~F.col(ID).startswith(f"{load_id}-"))
    if carried.isEmpty():
        return
    older = read_collection(spark, path).where(F.col(LOAD_ID) != load_id)
    ids = sized_broadcast(carried.distinct(), 2_000_000)
    # One row for each load.
    touched = [r[0] for r in older.join(ids, ID, "left_semi").select(LOAD_ID).distinct().collect()]
    kept = older.where(F.col(LOAD_ID).isin(touched)).join(ids, ID, "left_anti")
    if not carried.groupBy(ID).count().where("count > 1").isEmpty():
        touched.append(load_id)
        kept = kept.unionByName(own.dropDuplicates([ID]))
    if not touched:
        return
    _replace_loads(spark, path, kept, touched)


#: Where a collection keeps the new documents of loads that are being replaced. Readers don't see it.
REWRITE = "_rewrite"


def _replace_loads(spark: SparkSession, path: str, kept: DataFrame, touched: list[str]) -> None:
    """Give the loads named in ``touched`` the documents in ``kept``, and no others.

    The new documents are stored as a whole before any load is replaced. If the job is lost in
    between, ``restore_loads`` brings back what is missing.
    """
    path = path.rstrip("/")
    staged, schema = f"{path}/{REWRITE}/loads", read_collection(spark, path).schema
    kept.write.mode("overwrite").partitionBy(LOAD_ID).parquet(staged)
    rest = spark.read.schema(schema).parquet(staged)
    rest.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(LOAD_ID).parquet(path)
    left = {r[0] for r in rest.select(LOAD_ID).distinct().collect()}
    for emptied in set(touched) - left:
        nothing = spark.createDataFrame([], schema).drop(LOAD_ID)
        nothing.write.mode("overwrite").parquet(f"{path}/{LOAD_ID}={emptied}")
    fs, made = hadoop_fs(spark, f"{path}/{REWRITE}")
    fs.delete(made, True)


def restore_loads(spark: SparkSession, path: str) -> bool:
    """Bring back loads that an interrupted replacement had removed but not yet put in place.

    Returns whether there was such a replacement. Loads that are in place stay as they are.
    """
    path = path.rstrip("/")
    if not path_exists(spark, f"{path}/{REWRITE}/loads/_SUCCESS"):
        return False
    fs, staged = hadoop_fs(spark, f"{path}/{REWRITE}/loads")
    folders = [status.getPath().getName() for status in fs.listStatus(staged) if status.isDirectory()]
    for folder in folders:
        if folder.startswith(f"{LOAD_ID}=") and not path_exists(spark, f"{path}/{folder}"):
            spark.read.parquet(f"{path}/{REWRITE}/loads/{folder}").write.parquet(f"{path}/{folder}")
    return True


def erase_documents(spark: SparkSession, path: str, field: str, values: DataFrame) -> int:
    """Erase all documents whose ``field`` is among ``values`` (one column); return their number.

    Only loads that hold such documents are written anew, and nothing of their old files stays.
    Run it again after an interruption: it finishes the work.
    """
    interrupted = restore_loads(spark, path)
    stored = read_collection(spark, path)
    named = sized_broadcast(values.toDF(field).distinct())
    # One row for each load.
    found = {r[0]: r[1] for r in stored.join(named, field, "left_semi").groupBy(LOAD_ID).count().collect()}
    if found or interrupted:
        kept = stored.where(F.col(LOAD_ID).isin(list(found))).join(named, field, "left_anti").select(*stored.columns)
        _replace_loads(spark, path, kept, list(found))
    return sum(found.values())


def read_load(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """The documents of one load. Only its own folder is listed, however many loads there are."""
    folder, schema = f"{path.rstrip('/')}/{LOAD_ID}={load_id}", _read_schema_file(spark, path)
    if schema is None or not path_exists(spark, folder):
        # Some characters of a load id are written differently in its folder's name.
        return read_collection(spark, path).where(F.col(LOAD_ID) == F.lit(load_id))
    return spark.read.schema(schema.add(LOAD_ID, StringType())).option("basePath", path).parquet(folder)


#: Documents whose ids one task compares.
TASK_IDS = 500_000


def dealt_by_id(documents: DataFrame) -> DataFrame:
    """Deal documents out by ``_id`` to as many tasks as their number asks for.

    Nearly all ids differ, so a task that compares them keeps each one. This bounds its memory,
    however large the collection is.
    """
    return documents.repartition(documents.count() // TASK_IDS + 1, ID)


def bulk_insert(df: DataFrame, path: str, load_id: str | None = None) -> str:
    """Insert rows as new documents; fail the whole insert on any ``_id`` clash.

    Rows without ``_id`` get a new one. When rows carry ids, none may exist in
    the collection already and none may repeat within the insert; otherwise
    nothing is written.
    """
    spark = df.sparkSession
    if ID in df.columns:
        ids = df.select(ID, F.lit(1).alias("carried")).where(F.col(ID).isNotNull())
        if path_exists(spark, path):
            ids = ids.unionByName(read_collection(spark, path).select(ID, F.lit(0).alias("carried")))
        found = dealt_by_id(ids).groupBy(ID).agg(F.sum("carried").alias("carried"), F.count(F.lit(1)).alias("documents"))
        stored = (F.col("carried") > 0) & (F.col("documents") > F.col("carried"))
        repeated, clash = found.agg(F.bool_or(F.col("carried") > 1), F.bool_or(stored)).first()
        if repeated:
            raise ValueError("insert holds the same _id more than once")
        if clash:
            raise ValueError("insert holds an _id that the collection already stores")
    return append_documents(df, path, load_id=load_id or new_load_id(), replace=False)


def latest_per_key(
    changes: DataFrame,
    key: str,
    order: list[Column],
) -> DataFrame:
    """One change per key: the greatest under ``order`` (descending priority).

    A max-of-struct aggregate, so each task combines its own rows before
    the shuffle.
    """
    fields = [c for c in changes.columns if c != key]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in fields])
    return changes.groupBy(key).agg(F.max(ranked).alias("_w")).select(
        key, *[F.col("_w")[c].alias(c) for c in fields]
    )


def upsert(
    target: DataFrame,
    winners: DataFrame,
    key: str = ID,
    broadcast_max_rows: int = 2_000_000,
) -> DataFrame:
    """Replace target documents whose key has a change and insert new keys.

    ``winners`` holds at most one row per key. Target rows without a change
    pass through; the anti-join broadcasts the keys of the changes only when
    a count shows they are small.
    """
    cols = target.columns
    keys = sized_broadcast(winners.select(key), broadcast_max_rows)
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(winners.select(*cols), allowMissingColumns=True)


def multiset_difference(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose count differs between source and target: ``columns`` plus ``delta``.

    One aggregation over both sides (source rows +1, target rows -1); nulls
    group together. ``delta`` > 0 means rows missing from the target.
    """
    signed = source.select(*columns, F.lit(1).alias("_s")).unionByName(
        target.select(*columns, F.lit(-1).alias("_s"))
    )
    return signed.groupBy(*columns).agg(F.sum("_s").alias("delta")).where(F.col("delta") != 0)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities."""
    counts = reconcile(a, b, a.columns)
    return counts["missing_rows"] == counts["extra_rows"] == 0


#: Rows are compared by checksums in so many parts before any of them is shuffled.
CHECKSUM_PARTS = 4096


def _with_hashes(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns with a part number and two independent hashes of the whole row."""
    nested = (ArrayType, MapType, StructType)
    as_text = lambda c: F.to_json(F.struct(c), {"ignoreNullFields": "false"})
    values = [as_text(c) if isinstance(df.schema[c].dataType, nested) else F.col(c) for c in columns]
    # Spark's hashes skip nulls, so where they stand is hashed too.
    values += [F.col(c).isNull() for c in columns]
    df = df.select(*columns, F.xxhash64(*values).alias("_h"), F.xxhash64(F.lit("again"), *values).alias("_g"))
    return df.withColumn("_part", F.pmod("_h", F.lit(CHECKSUM_PARTS)).cast("int"))


def reconcile(source: DataFrame, target: DataFrame, columns: list[str]) -> dict[str, int]:
    """Count rows missing from or extra in ``target`` as multisets over ``columns``.

    Nulls compare equal. A row twice in the source must be twice in the
    target. Both sides are first reduced to one checksum per part, where they are read. Only rows
    of parts that differ are shuffled and compared, so equal tables move no rows at all.
    """
    sides = [_with_hashes(side, columns).withColumn("_s", F.lit(sign)) for side, sign in ((source, 1), (target, -1))]
    signed = sides[0].unionByName(sides[1])
    # Sums of 31 bits can't overflow below four billion rows a part.
    piece = lambda h, down: F.sum(F.col("_s") * F.shiftrightunsigned(h, down).bitwiseAND(F.lit(0x7FFFFFFF)))
    sums = [piece("_h", 32), piece("_g", 0), piece("_g", 32)]
    parts = signed.groupBy("_part").agg(
        F.count(F.when(F.col("_s") > 0, 1)).alias("src"), F.count(F.when(F.col("_s") < 0, 1)).alias("tgt"), *[c.alias(f"c{i}") for i, c in enumerate(sums)]
    ).collect()
    found = {"source_rows": sum(p["src"] for p in parts), "target_rows": sum(p["tgt"] for p in parts), "missing_rows": 0, "extra_rows": 0}
    unequal = [p["_part"] for p in parts if p["src"] != p["tgt"] or p["c0"] or p["c1"] or p["c2"]]
    if unequal:
        left, right = (side.where(F.col("_part").isin(unequal)) for side in sides)
        delta = F.col("delta")
        r = multiset_difference(left, right, columns).agg(F.sum(F.greatest(delta, F.lit(0))), F.sum(F.greatest(-delta, F.lit(0)))).first()
        found |= {"missing_rows": int(r[0] or 0), "extra_rows": int(r[1] or 0)}
    return found
