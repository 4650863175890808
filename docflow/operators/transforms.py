"""Record-level transformations: rename, project, add, drop, join, map.

These are the building blocks of the recommender pipelines. All but
``map_records`` are plain DataFrame operations that Catalyst collapses into
one projection; ``map_records`` runs user-written Python per record over
Arrow batches for code that cannot be expressed with built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimension tables at or below this many rows are broadcast to the join.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# ... if they also take at most this much memory on each executor.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def rename_fields(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename fields one pair after another (``a->b`` then ``b->c`` gives ``c``).

    Case-only renames keep the column. Renaming onto another existing name
    would create duplicate columns, so it is rejected.
    """
    for old, new in pairs:
        names = df.columns
        if old not in names:
            raise ValueError(f"no field named {old!r}")
        clash = [n for n in names if n.lower() == new.lower() and n != old]
        if clash:
            raise ValueError(f"cannot rename {old!r} onto existing field {new!r}")
        df = df.withColumnRenamed(old, new)
    return df


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns all at once (``{a: b, b: c}`` on ``(a, b)`` gives ``(b, c)``)."""
    missing = [k for k in mapping if k not in df.columns]
    if missing:
        raise ValueError(f"no fields named {missing}")
    new_names = [mapping.get(c, c) for c in df.columns]
    if len(set(n.lower() for n in new_names)) != len(new_names):
        raise ValueError(f"renaming would duplicate a column: {new_names}")
    return df.toDF(*new_names)


def add_field(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace one computed field, keeping all others."""
    return df.withColumn(name, value)


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the listed fields; names that are absent are ignored."""
    return df.drop(*names)


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in this order (fails on an absent name)."""
    return df.select(*[F.col(n) for n in names])


def _row_bytes(df: DataFrame) -> Column:
    """About how much memory a row takes: the length of its texts and nested values, and 16 bytes a field."""
    sizes = [F.lit(16 * len(df.columns)).cast("long")]
    for field in df.schema.fields:
        value = df[f"`{field.name.replace('`', '``')}`"]
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(value), F.lit(0)).cast("long"))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0)).cast("long"))
    return reduce(lambda x, y: x + y, sizes)


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and their size.

    Above either bound the frame is returned unmarked, so Spark plans a
    shuffle (sort-merge) join and adaptive execution splits skewed keys.
    """
    if max_rows <= 0:
        return df
    n, size = df.select(_row_bytes(df).alias("size")).limit(max_rows + 1).agg(F.count("*"), F.sum("size")).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def join_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffix: str = "_right",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left outer equi-join on shared column names.

    The keys appear once; unmatched left rows get nulls; null keys never
    match; duplicate right keys multiply rows. Non-key right columns whose
    names clash with left columns get ``suffix`` so the result has no
    ambiguous column. The right side is broadcast only when a count shows it
    is small enough.
    """
    on = list(on)
    left_names = {c.lower() for c in left.columns}
    renamed = right.select(
        *[
            F.col(c).alias(c + suffix) if (c.lower() in left_names and c not in on) else F.col(c)
            for c in right.columns
        ]
    )
    return left.join(sized_broadcast(renamed, broadcast_max_rows), on=on, how="left")


def map_records(
    df: DataFrame,
    fn: Callable[[dict], dict],
    schema: StructType | str,
) -> DataFrame:
    """Apply a Python function to every record, one record in and one out.

    ``fn`` gets each record as a ``dict`` and returns a ``dict`` holding the
    output schema's fields (it may add fields). Records travel as Arrow
    batches, so nullable integers stay integers. An exception fails the job.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        for batch in batches:
            rows = [fn(dict(r)) for r in batch.to_pylist()]
            cols = {n: [r.get(n) for r in rows] for n in arrow_schema.names}
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast from one list of (source, target, type).

    A value that does not convert becomes null instead of failing. The
    type ``timestamp_seconds`` reads an integer column as epoch seconds.
    """
    cols = []
    for src, dst, typ in mapping:
        c = F.col(src)
        if typ == "timestamp_seconds":
            cols.append(F.timestamp_seconds(c).alias(dst))
            continue
        if typ.lower().startswith("decimal"):
            # Infinities and NaN never fit a decimal; try_cast rejects values out of range.
            number = c.try_cast("double")
            c = F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), c)
        cols.append(c.try_cast(typ).alias(dst))
    return df.select(*cols)


def one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row per key under ``order`` (ascending expressions).

    Written as a min-of-struct aggregate rather than a window, so each task
    combines its own rows before the shuffle and a hot key never lands in one
    task as a whole group. ``order`` should make the order total.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in others],
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(ranked).alias("_first"))
        .select(*keys, *[F.col("_first")[c].alias(c) for c in others])
    )
