"""Columns computed batch by batch in Arrow, appended to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many rows are worked on at once: what a task holds beside an Arrow batch is several times their size.
SLICE_ROWS = 256


def column(df: DataFrame, name: str):
    """The column of exactly this name, dots and backticks included."""
    return df["`" + name.replace("`", "``") + "`"]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, a few at a time."""
    return (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, len(b), SLICE_ROWS))


def append_columns(
    df: DataFrame,
    inputs: Sequence[str],
    make: Callable[..., Sequence[pa.Array]],
    added: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns ``added`` (a DDL string), made by ``make`` from the Arrow arrays of ``inputs``.

    ``make`` runs once per slice of an Arrow batch and returns one array per added column.
    ``keep`` names the columns to carry along (default: all).  A kept column
    whose name an added column also has, in any case, is replaced by it.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([*(T.StructField(c, df.schema[c].dataType) for c in kept), *new])
    names, n = schema.names, len(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = batch.columns
            yield pa.RecordBatch.from_arrays([*columns[n:], *make(*columns[:n])], names=names)

    read = [column(df, c).alias(f"_in{i}") for i, c in enumerate(inputs)]
    return df.select(*read, *(column(df, c).alias(f"_kept{i}") for i, c in enumerate(kept))).mapInArrow(run, schema)


def text_or_empty(df: DataFrame, name: str):
    """The text column as a string, a null as the empty text."""
    return F.coalesce(column(df, name).cast("string"), F.lit(""))


def share_model(spark: SparkSession, model: object) -> Callable[[], object]:
    """Send a model to all executors; the returned function gives it there.

    Only its attributes, arrays and plain values, are broadcast: its class
    travels with the function, as executors need not have this package.
    """
    state, kind = spark.sparkContext.broadcast(vars(model)), type(model)

    def get() -> object:
        made = kind.__new__(kind)
        made.__dict__.update(state.value)
        return made

    return get


def with_own_columns(docs: DataFrame, taken: Sequence[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps, with the columns of ``docs`` unchanged.

    Columns with a name that ``choose`` uses for itself (``taken``) are put aside meanwhile.
    """
    aside = {c: f"_aside_{i}" for i, c in enumerate(docs.columns) if c.lower() in taken}
    chosen = choose(docs.select(*(column(docs, c).alias(aside.get(c, c)) for c in docs.columns)))
    return chosen.select(*(column(chosen, aside.get(c, c)).alias(c) for c in docs.columns))
