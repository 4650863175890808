"""Airport document jobs: import, export, flatten, validate and monitor.

Airport documents arrive as JSON Lines files (``ident, type, name,
geometry {type, coordinates [lon, lat]}``). The import loads every object
line as a document with a new ``_id`` and quarantines the rest; exports
write the collection back as one named file. The reports here monitor the
delivered files and the stored documents.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docflow.operators import collection as coll
from docflow.operators.documents import discover_schema, explode_array, infer_schema, path_text, relationalize
from docflow.operators.variants import accept_repeated_keys, has_field, leaves, parse, typed
from docflow.session import run_dir
from docflow.sinks.files import CSV_READ_OPTIONS, publish_single_file, write_json_lines
from docflow.sources.json_lines import (
    AIRPORT_DDL,
    AIRPORT_EXTRA_DDL,
    BLANK,
    OBJECT,
    bad_lines,
    documents_from_lines,
    fail_on_bad_lines,
    line_kind,
    read_json,
)
from docflow.sources.text_lines import read_text_lines
from docflow.functions.text import strip_space
from docflow.tables import AIRPORT_LINES, AIRPORTS, read_table

AIRPORT_FIELDS = ["ident", "type", "name", "geometry"]

# --------------------------------------------------------------------- import


def import_json_lines(
    lines: DataFrame,
    collection: str,
    quarantine: str | None = None,
    load_id: str | None = None,
    strict: bool = False,
) -> str:
    """Load numbered JSON lines (``file_name, line_no, value``) into a collection.

    Each object line becomes a document with all its fields, kept as one VARIANT ``doc``, so
    the documents of a collection may differ. It has an ``_id``, its own or a new one, and its
    source file and line; bad lines go to ``quarantine`` (strict mode fails instead).
    Blank lines are skipped. Returns the load id; a retried load id replaces
    its own documents only.
    """
    # Both outputs read the numbered lines; keep them rather than re-scan and
    # re-number the files (a lost block is recomputed from the files).
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if strict:
            fail_on_bad_lines(lines)
        load_id = load_id or coll.new_load_id()
        if quarantine:
            (
                bad_lines(lines)
                .withColumn(coll.LOAD_ID, F.lit(load_id))
                .write.option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .partitionBy(coll.LOAD_ID)
                .parquet(quarantine)
            )
        coll.append_documents(whole_documents(lines), collection, load_id=load_id)
    finally:
        lines.unpersist()
    return load_id


def whole_documents(lines: DataFrame) -> DataFrame:
    """The object lines as VARIANT documents, each with the ``_id`` it carries, if any."""
    objects = accept_repeated_keys(lines).where(line_kind(F.col("value")) == F.lit(OBJECT))
    parsed = objects.select("file_name", "line_no", parse(F.col("value")).alias("doc"))
    return parsed.select(F.try_variant_get("doc", "$._id", "string").alias(coll.ID), "file_name", "line_no", "doc")


def typed_documents(documents: DataFrame, schema: str = AIRPORT_DDL) -> DataFrame:
    """Declared fields of imported documents, beside their ``_id`` and source line."""
    fields = StructType.fromDDL(schema).fields
    return documents.select("file_name", "line_no", coll.ID, *(typed(F.col("doc"), f.dataType, f'$["{f.name}"]').alias(f.name) for f in fields))


def import_airport_files(
    spark: SparkSession,
    landing_root: str,
    collection: str,
    quarantine: str | None = None,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import every JSON Lines file under ``landing_root``; return the loaded documents."""
    lines = read_text_lines(spark, landing_root)
    load_id = import_json_lines(lines, collection, quarantine, load_id=load_id, strict=strict)
    return typed_documents(coll.read_load(spark, collection, load_id))


def export_collection_json(
    spark: SparkSession,
    collection: str,
    target_dir: str,
    file_name: str,
    columns: list[str] | None = None,
) -> str:
    """Export a collection, ``_id`` included, as exactly one JSON Lines file."""
    docs = coll.read_collection(spark, collection)
    docs = docs.select(*(columns or [c for c in docs.columns if c != coll.LOAD_ID]))
    return publish_single_file(docs, target_dir, file_name, fmt="json")


def document_texts(documents: DataFrame) -> DataFrame:
    """Imported documents as JSON texts with all their fields, ``_id`` and source line included.

    Where a document has a field of such a name itself, its own value stays.
    """
    doc = F.col("doc")
    added = F.to_json(F.struct(*(F.when(~has_field(doc, c), F.col(c)).alias(c) for c in (coll.ID, "file_name", "line_no"))))
    fields = [F.substring(text, 2, 1 << 30) for text in (added, F.to_json(doc))]
    comma = F.when((added == "{}") | (F.to_json(doc) == "{}"), "").otherwise(",")
    return documents.select(F.concat(F.lit("{"), F.regexp_replace(fields[0], r"\}$", ""), comma, fields[1]).alias("value"))


def export_documents(spark: SparkSession, collection: str, target_dir: str, file_name: str) -> str:
    """Export whole imported documents as exactly one JSON Lines file."""
    return publish_single_file(document_texts(coll.read_collection(spark, collection)), target_dir, file_name, fmt="text")


def document_leaves(spark: SparkSession, path: str) -> DataFrame:
    """What an exported file holds, one row per leaf of each document, with the document's source line."""
    lines = accept_repeated_keys(spark.read.text(path)).select(parse(F.col("value")).alias("doc"))
    source = lines.select(F.try_variant_get("doc", "$.file_name", "string").alias("file_name"), F.try_variant_get("doc", "$.line_no", "bigint").alias("line_no"), "doc")
    found = leaves(source)
    added = (F.size("path") == 1) & F.element_at("path", 1).isin(coll.ID, "file_name", "line_no")
    # A document without fields of its own still has its row.
    alone = found.groupBy("file_name", "line_no").agg(F.every(F.coalesce(F.try_element_at("path", F.lit(1)).isin(coll.ID, "file_name", "line_no"), F.lit(True))).alias("alone"))
    blank = alone.where("alone").select("file_name", "line_no", F.array().cast("array<string>"), F.lit("object"), F.lit(None).cast("string"), F.lit(None).cast("double"))
    return found.where(~added).unionAll(blank)


# ------------------------------------------------------------------ flattening


def relationalize_airports(airports: DataFrame) -> DataFrame:
    """Flat parent table: one row per document, one column per leaf path."""
    parent, _ = relationalize(airports, key="doc_key")
    return parent.select(
        "doc_key",
        "ident",
        "type",
        "name",
        "geometry_type",
        F.col("geometry_coordinates_count").cast("int").alias("geometry_coordinates_count"),
    )


def airport_coordinates_child(airports: DataFrame) -> DataFrame:
    """One row per coordinate with its 0-based position, parent fields copied."""
    out = explode_array(airports, F.col("geometry.coordinates"), ("ident", "type", "name"))
    return out.select("ident", "type", "name", F.col("pos").cast("int").alias("pos"), "value")


def airports_flat(airports: DataFrame) -> DataFrame:
    """Flat rows with longitude and latitude for spreadsheet users."""
    coords = F.col("geometry.coordinates")
    return airports.select(
        "ident",
        "type",
        "name",
        F.col("geometry.type").alias("geometry_type"),
        F.when(coords.isNotNull(), F.size(coords)).cast("int").alias("geometry_coordinates_count"),
        F.try_element_at(coords, F.lit(1)).alias("longitude"),
        F.try_element_at(coords, F.lit(2)).alias("latitude"),
    )


FLAT_DDL = (
    "ident STRING, type STRING, name STRING, geometry_type STRING, "
    "geometry_coordinates_count INT, longitude DOUBLE, latitude DOUBLE"
)

# ------------------------------------------------------------------ validation

_IDENT_OK = r"^[A-Z0-9]+$"
FLAGS = ("bad_ident", "no_name", "bad_geometry", "bad_position")


def _flag_exprs() -> dict[str, "F.Column"]:
    """The validity flags of an airport document, as column expressions."""
    ident = strip_space(F.col("ident"))
    coords = F.col("geometry.coordinates")
    n = F.when(coords.isNotNull(), F.size(coords))
    lon = F.try_element_at(coords, F.lit(1))
    lat = F.try_element_at(coords, F.lit(2))
    bad_ident = F.coalesce((ident == F.lit("")) | ~ident.rlike(_IDENT_OK), F.lit(True))
    no_name = F.coalesce(strip_space(F.col("name")) == F.lit(""), F.lit(True))
    bad_geometry = F.coalesce(
        F.col("geometry").isNull()
        | ~F.col("geometry.type").eqNullSafe(F.lit("Point"))
        | (n != F.lit(2)),
        F.lit(True),
    )
    in_range = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    bad_position = F.coalesce((n == F.lit(2)) & ~F.coalesce(in_range, F.lit(False)), F.lit(False))
    return {
        "bad_ident": bad_ident,
        "no_name": no_name,
        "bad_geometry": bad_geometry,
        "bad_position": bad_position,
    }


def with_validity(airports: DataFrame) -> DataFrame:
    """Documents with their flags and ``valid`` (no flag set)."""
    flags = _flag_exprs()
    valid = ~(flags["bad_ident"] | flags["no_name"] | flags["bad_geometry"] | flags["bad_position"])
    return airports.select(*airports.columns, *[e.alias(n) for n, e in flags.items()], valid.alias("valid"))


def validate_airports(airports: DataFrame) -> DataFrame:
    """One row per document: ``ident, name``, each flag and ``valid``."""
    return with_validity(airports).select("ident", "name", *FLAGS, "valid")


def quarantine_invalid_airports(airports: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid documents to one table and flagged ones, with their flags, to another."""
    checked = with_validity(airports).cache()
    try:
        checked.where("valid").select(*airports.columns).write.parquet(valid_path)
        checked.where("NOT valid").write.parquet(quarantine_path)
    finally:
        checked.unpersist()


# ------------------------------------------------------------------- reports


def airport_ident_conflicts(airports: DataFrame) -> DataFrame:
    """Idents held by more than one document, with their distinct variants and names."""
    variant = F.to_json(F.struct("type", "name", "geometry"))
    return (
        airports.groupBy("ident")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct(variant).alias("variants"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("documents") > 1)
    )


def airports_by_type(airports: DataFrame) -> DataFrame:
    """Documents, distinct idents, named and located documents per facility type."""
    located = F.col("geometry").isNotNull() & F.col("geometry.coordinates").isNotNull()
    return airports.groupBy("type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("ident").alias("idents"),
        F.count("name").alias("named"),
        F.count(F.when(located, F.lit(1))).alias("located"),
    )


def airport_grid_density(airports: DataFrame) -> DataFrame:
    """Airports per one-degree cell; 180 and 90 fall in cells 179 and 89."""
    coords = F.col("geometry.coordinates")
    lon = F.try_element_at(coords, F.lit(1))
    lat = F.try_element_at(coords, F.lit(2))
    ok = (F.size(coords) == 2) & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    cells = airports.where(coords.isNotNull() & F.coalesce(ok, F.lit(False))).select(
        "ident",
        F.least(F.floor(lon), F.lit(179)).cast("int").alias("cell_lon"),
        F.least(F.floor(lat), F.lit(89)).cast("int").alias("cell_lat"),
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("ident").alias("idents")
    )


def airport_file_load_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, loaded, quarantined and blank counts and arrival time."""
    return line_counts(lines, F.max("arrived_at").alias("arrived_at"))


def line_counts(lines: DataFrame, *more) -> DataFrame:
    """Per file: its lines, and how many of them load, are quarantined or are blank."""
    kind = line_kind(F.col("value"))
    return lines.groupBy("file_name").agg(
        *more,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == F.lit(OBJECT), F.lit(1))).alias("loaded"),
        F.count(F.when(~kind.isin(OBJECT, BLANK), F.lit(1))).alias("quarantined"),
        F.count(F.when(kind == F.lit(BLANK), F.lit(1))).alias("blank"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """For each file, the earlier file with identical content, if any.

    A file's content is summarized by its line count and two independent
    64-bit hashes summed over (line number, text); files with equal
    summaries are candidates, and each candidate is confirmed line by line
    against its original, so no whole file ever sits in one row or task.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.xxhash64(F.lit("salt"), F.col("value"), F.col("line_no"))
    sig = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
        F.max("arrived_at").alias("arrived_at"),
    )
    first = Window.partitionBy("n", "s1", "s2").orderBy("arrived_at", "file_name")
    ranked = sig.withColumn("original", F.first("file_name").over(first))
    candidates = ranked.where(F.col("original") != F.col("file_name")).select("file_name", "original")
    a = lines.select("file_name", "line_no", F.col("value").alias("v"))
    b = lines.select(F.col("file_name").alias("original"), "line_no", F.col("value").alias("ov"))
    mismatched = (
        candidates.join(a, "file_name")
        .join(b, ["original", "line_no"], "left")
        .where(~F.col("v").eqNullSafe(F.col("ov")))
        .select("file_name")
        .distinct()
    )
    confirmed = candidates.join(mismatched, "file_name", "left_anti")
    return sig.select("file_name").join(confirmed, "file_name", "left").select(
        "file_name", F.col("original").alias("duplicate_of")
    )


def discover_line_schema(lines: DataFrame) -> DataFrame:
    """Field paths, JSON types and counts over the object lines."""
    objects = accept_repeated_keys(lines).where(line_kind(F.col("value")) == F.lit(OBJECT))
    return discover_schema(objects).withColumn("path", path_text(F.col("path")))


def infer_line_schema(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The table schema the JSON reader would infer from the object lines."""
    objects = accept_repeated_keys(lines).where(line_kind(F.col("value")) == F.lit(OBJECT))
    report = discover_schema(objects).cache()
    try:
        rows = infer_schema(report, objects.count())
    finally:
        report.unpersist()
    return spark.createDataFrame(rows, "field STRING, data_type STRING, nullable BOOLEAN")


# ---------------------------------------------------------- collection jobs


def append_loads(airports: DataFrame, collection: str, load_ids: list[str]) -> DataFrame:
    """Load the same documents under each load id in turn; return the collection."""
    for load_id in load_ids:
        coll.append_documents(airports, collection, load_id=load_id)
    spark = airports.sparkSession
    return coll.read_collection(spark, collection).select(coll.LOAD_ID, coll.ID, *AIRPORT_FIELDS)


def stored_with_ids(airports: DataFrame, collection: str) -> DataFrame:
    """Store documents with new ids and read them back from the collection."""
    load_id = coll.append_documents(airports, collection)
    return coll.read_load(airports.sparkSession, collection, load_id).select(coll.ID, *AIRPORT_FIELDS)


def json_round_trip(airports: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines part files and read them back with the declared schema."""
    write_json_lines(airports.select(*AIRPORT_FIELDS), folder)
    return read_json(airports.sparkSession, folder, schema=AIRPORT_DDL)


def import_export_round_trip(airports: DataFrame, work: str) -> DataFrame:
    """Write documents as JSON Lines, import them, export the collection, read the export."""
    spark = airports.sparkSession
    delivered = f"{work}/delivered"
    write_json_lines(airports.select(*AIRPORT_FIELDS), delivered)
    collection = f"{work}/db/airports"
    import_airport_files(spark, delivered, collection)
    path = export_documents(spark, collection, f"{work}/export", "airports.json")
    return read_json(spark, path, schema="_id STRING, " + AIRPORT_DDL)


def reconcile_import(airports: DataFrame, work: str) -> DataFrame:
    """Import the documents and compare source and target as multisets, ignoring ``_id``."""
    spark = airports.sparkSession
    delivered = f"{work}/delivered"
    write_json_lines(airports.select(*AIRPORT_FIELDS), delivered)
    target = import_airport_files(spark, delivered, f"{work}/db/airports")
    counts = coll.reconcile(airports, target, AIRPORT_FIELDS)
    return spark.createDataFrame(
        [("airports", counts["source_rows"], counts["target_rows"], counts["missing_rows"], counts["extra_rows"])],
        "table_name STRING, source_rows BIGINT, target_rows BIGINT, missing_rows BIGINT, extra_rows BIGINT",
    )


def append_with_new_fields(airports: DataFrame, lines: DataFrame, collection: str) -> DataFrame:
    """Append documents that carry extra fields, widening the collection's schema."""
    spark = airports.sparkSession
    coll.append_documents(airports.select(*AIRPORT_FIELDS), collection)
    extra = documents_from_lines(lines, AIRPORT_EXTRA_DDL, keep=())
    coll.append_documents(extra, collection)
    return coll.read_collection(spark, collection).select(
        *AIRPORT_FIELDS, "elevation_ft", "iso_country"
    )


# -------------------------------------------------------- jobs over a folder


def relationalize_airports_job(spark: SparkSession, root: str) -> DataFrame:
    return relationalize_airports(read_table(spark, root, AIRPORTS))


def airport_coordinates_child_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_coordinates_child(read_table(spark, root, AIRPORTS))


def export_airports_flat_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish flat airports as one CSV file and read the file back."""
    out = run_dir(spark, "airports-csv")
    path = publish_single_file(airports_flat(read_table(spark, root, AIRPORTS)), out, "airports.csv")
    return spark.read.options(**CSV_READ_OPTIONS).option("header", True).schema(FLAT_DDL).csv(path)


def validate_airport_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Flag every document and quarantine the invalid ones next to a clean table."""
    docs = read_table(spark, root, AIRPORTS)
    work = run_dir(spark, "validate-airports")
    quarantine_invalid_airports(docs, f"{work}/valid", f"{work}/quarantine")
    return validate_airports(docs)


def airport_ident_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_ident_conflicts(read_table(spark, root, AIRPORTS))


def airports_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return airports_by_type(read_table(spark, root, AIRPORTS))


def airport_grid_density_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_grid_density(read_table(spark, root, AIRPORTS))


def airport_file_load_report_job(spark: SparkSession, root: str) -> DataFrame:
    return airport_file_load_report(read_table(spark, root, AIRPORT_LINES))


def dedupe_redelivered_files_job(spark: SparkSession, root: str) -> DataFrame:
    return redelivered_files(read_table(spark, root, AIRPORT_LINES))


def quarantine_bad_json_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """List bad lines and keep them in a quarantine table."""
    bad = bad_lines(read_table(spark, root, AIRPORT_LINES))
    path = run_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def discover_airport_line_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_line_schema(read_table(spark, root, AIRPORT_LINES))


def infer_airport_json_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_line_schema(spark, read_table(spark, root, AIRPORT_LINES))


def append_airports_collection_job(spark: SparkSession, root: str) -> DataFrame:
    collection = run_dir(spark, "collections") + "/db/airports"
    return append_loads(read_table(spark, root, AIRPORTS), collection, ["a", "a", "b"])


def assign_document_ids_job(spark: SparkSession, root: str) -> DataFrame:
    collection = run_dir(spark, "collections") + "/db/airports"
    return stored_with_ids(read_table(spark, root, AIRPORTS), collection)


def json_lines_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    return json_round_trip(read_table(spark, root, AIRPORTS), run_dir(spark, "json-round-trip"))


def import_export_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    exported = import_export_round_trip(read_table(spark, root, AIRPORTS), run_dir(spark, "import-export"))
    return exported.select(*AIRPORT_FIELDS)


def reconcile_airport_import_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_import(read_table(spark, root, AIRPORTS), run_dir(spark, "reconcile"))


def append_with_new_fields_job(spark: SparkSession, root: str) -> DataFrame:
    collection = run_dir(spark, "collections") + "/db/airports"
    return append_with_new_fields(
        read_table(spark, root, AIRPORTS), read_table(spark, root, AIRPORT_LINES), collection
    )


# ------------------------------------------------------- what each job returns, as DuckDB SQL

_KIND_SQL = """
CASE WHEN regexp_replace(value, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank'
     WHEN NOT json_valid(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) THEN 'malformed'
     WHEN json_type(regexp_replace(value, '^\\s+|\\s+$', '', 'g')::JSON) = 'OBJECT' THEN 'object'
     ELSE 'not_object' END
"""

AIRPORT_COORDINATES_CHILD_SQL = """
SELECT ident, type, name, CAST(u.pos - 1 AS INTEGER) AS pos, u.value
FROM airports,
     LATERAL (SELECT generate_subscripts(geometry.coordinates, 1) AS pos,
                     unnest(geometry.coordinates) AS value) u
WHERE geometry IS NOT NULL AND geometry.coordinates IS NOT NULL
"""

AIRPORT_IDENT_CONFLICTS_SQL = """
SELECT ident, count(*) AS documents,
       count(DISTINCT to_json(struct_pack(type := type, name := name, geometry := geometry))) AS variants,
       list_sort(list_distinct(list(name))) AS names
FROM airports GROUP BY ident HAVING count(*) > 1
"""

AIRPORTS_BY_TYPE_SQL = """
SELECT type, count(*) AS documents, count(DISTINCT ident) AS idents, count(name) AS named,
       count(*) FILTER (WHERE geometry IS NOT NULL AND geometry.coordinates IS NOT NULL) AS located
FROM airports GROUP BY type
"""

AIRPORT_GRID_DENSITY_SQL = """
WITH p AS (
  SELECT ident, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat
  FROM airports
  WHERE len(geometry.coordinates) = 2
)
SELECT CAST(least(floor(lon), 179) AS INTEGER) AS cell_lon, CAST(least(floor(lat), 89) AS INTEGER) AS cell_lat,
       count(*) AS documents, count(DISTINCT ident) AS idents
FROM p WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2
"""

VALIDATE_AIRPORT_DOCUMENTS_SQL = """
WITH a AS (
  SELECT ident, name, geometry,
         regexp_replace(ident, '^\\s+|\\s+$', '', 'g') AS t,
         len(geometry.coordinates) AS n,
         geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat
  FROM airports
), f AS (
  SELECT ident, name,
         coalesce(t = '' OR NOT regexp_full_match(t, '[A-Z0-9]+'), true) AS bad_ident,
         coalesce(regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '', true) AS no_name,
         coalesce(geometry IS NULL OR geometry.type IS DISTINCT FROM 'Point' OR n <> 2, true) AS bad_geometry,
         coalesce(n = 2 AND NOT coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false), false) AS bad_position
  FROM a
)
SELECT *, NOT (bad_ident OR no_name OR bad_geometry OR bad_position) AS valid FROM f
"""

AIRPORT_FILE_LOAD_REPORT_SQL = f"""
WITH k AS (SELECT file_name, arrived_at, {_KIND_SQL} AS kind FROM airport_lines)
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'object') AS loaded,
       count(*) FILTER (WHERE kind IN ('malformed', 'not_object')) AS quarantined,
       count(*) FILTER (WHERE kind = 'blank') AS blank
FROM k GROUP BY file_name
"""

QUARANTINE_BAD_JSON_LINES_SQL = f"""
SELECT file_name, line_no, value, reason
FROM (SELECT file_name, line_no, value, {_KIND_SQL} AS reason FROM airport_lines)
WHERE reason IN ('malformed', 'not_object')
"""

DEDUPE_REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT file_name, max(arrived_at) AS arrived_at,
         string_agg(CAST(line_no AS VARCHAR) || ':' || length(value) || ':' || value, chr(10) ORDER BY line_no) AS content
  FROM airport_lines GROUP BY file_name
), r AS (
  SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS orig FROM c
)
SELECT file_name, CASE WHEN orig <> file_name THEN orig END AS duplicate_of FROM r
"""

AIRPORTS_SQL = "SELECT ident, type, name, geometry FROM airports"

EXPORT_AIRPORTS_FLAT_CSV_SQL = """
SELECT ident, type, name, geometry.type AS geometry_type,
       CAST(len(geometry.coordinates) AS INTEGER) AS geometry_coordinates_count,
       geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude
FROM airports
"""

RECONCILE_AIRPORT_IMPORT_SQL = """
SELECT 'airports' AS table_name, count(*) AS source_rows, count(*) AS target_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM airports
"""

READ_AIRPORT_TEXT_LINES_SQL = "SELECT file_name, line_no, value FROM airport_lines"
