"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


class AliasedColumns:
    """Temporary aliases for input columns, to avoid name collisions with intermediate columns."""

    def __init__(self, documents_df: DataFrame) -> None:
        self._names = documents_df.columns
        self.rows = documents_df.toDF(
            *(f"carried_{index}" for index in range(len(self._names)))
        )

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"The documents have no column {name!r}")
        return F.col(f"carried_{self._names.index(name)}")

    def key(self, *columns: str) -> Column:
        """Build a non-null join key whose content hash distinguishes rows sharing a ``doc_id``."""
        content_hash = F.xxhash64(self["text"], *(self[name] for name in columns))
        return F.struct(self["doc_id"].alias("id"), content_hash.alias("content"))

    def restore(self, rows: DataFrame, /, **outputs: Column) -> DataFrame:
        """Restore the input column names and add ``outputs``, replacing any same-named columns."""
        names = [
            name.lower() if name.lower() in outputs else name for name in self._names
        ]
        columns = [
            outputs.pop(name, F.col(f"carried_{index}"))
            for index, name in enumerate(names)
        ]
        # Rename after the select, or an output's reference to an intermediate column could
        # resolve to an input column of the same name.
        return rows.select(*columns, *outputs.values()).toDF(*names, *outputs)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once so that lambdas in ``body`` do not recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return empty_if_null(text).cast("binary")


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based indices. A null list leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
