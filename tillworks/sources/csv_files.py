"""Read and write CSV files with a header, using the dialect defined in ``tillworks.functions.csv_fields``.

In multiline mode, Spark's CSV reader processes each file in a single task. This module instead reads lines from file
blocks in parallel, regardless of file size, and reassembles them into records. A line with a quote that is never
properly closed becomes a single malformed record, and parsing resumes on the next line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillworks.functions.columns import named, nan_to_null
from tillworks.functions.csv_fields import (
    ends_record,
    continues_quoted_field,
    opens_quoted_field,
    cast_field,
)
from tillworks.operators.records import (
    VALID_OUTCOMES,
    select_invalid_records,
    infer_types,
    parse_records,
    select_valid_rows,
    cast_to_schema,
)
from tillworks.session import session_settings
from tillworks.sources.files import validate_overwrite_path
from tillworks.sources.scratch import materialize

_HEADER_OUTCOME = "header"
# Without charToEscapeQuoteEscaping, Spark's reader treats a NUL character next to a quote as an escape and drops it.
_READER_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class CsvTable:
    """CSV records, parsed once and materialized in scratch storage for reuse."""

    records: DataFrame
    declared_schema: StructType | None = None

    @property
    def profile(self) -> DataFrame:
        """Each column's position, inferred type and counts of present and missing values."""
        valid_rows = select_valid_rows(self.records)
        return infer_types(valid_rows.to(_string_schema(valid_rows.columns)))

    @cached_property
    def columns(self) -> list[Row]:
        """The collected ``profile`` rows, in header order."""
        return sorted(self.profile.collect(), key=lambda column: column.position)

    @property
    def rows(self) -> DataFrame:
        """The valid records, using the declared schema if provided and the inferred schema otherwise."""
        return self._typed(select_valid_rows(self.records))

    def head(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` valid rows, ordered by file name and line number."""
        first_rows = (
            self.records.filter(col("outcome").isin(*VALID_OUTCOMES))
            .orderBy("file", "line_no")
            .limit(n)
        )
        return self._typed(first_rows.select("fields.*"))

    @property
    def rejected(self) -> DataFrame:
        """Records that are malformed or do not match the schema, with their file, line number and raw text."""
        return select_invalid_records(self.records)

    def _typed(self, df: DataFrame) -> DataFrame:
        if self.declared_schema is not None:
            return df
        fields = [
            StructField(column.column_name, DataType.fromDDL(column.inferred_type))
            for column in self.columns
        ]
        return cast_to_schema(df, StructType(fields))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> CsvTable:
    """Read a CSV file, or a directory of CSV files with identical headers."""
    column_names = (
        schema.names if schema else spark.read.csv(path, **_READER_OPTIONS).columns
    )
    if not column_names:
        raise ValueError(f"{path} has no header")
    outcome = col("outcome")
    is_header = col("line_no") == 1
    # Both passes must use the same file splits, even if the cluster scales up in between.
    with session_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        parsed = parse_records(
            _read_records(spark, path), schema or _string_schema(column_names)
        )
        tagged = parsed.withColumn(
            "outcome", when(is_header, _HEADER_OUTCOME).otherwise(outcome)
        )
        records = materialize(
            tagged.withColumn(
                "record_text", when(~outcome.isin(*VALID_OUTCOMES), col("record_text"))
            )
        )
    min_header, max_header = (
        records.filter(outcome == _HEADER_OUTCOME)
        .agg(F.min("record_text"), F.max("record_text"))
        .first()
    )
    if min_header != max_header or min_header == "":
        raise ValueError(f"the files in {path} do not all start with the same header")
    return CsvTable(records, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header, overwriting any previous export.

    Nulls, NaNs and empty strings become empty fields. Other values are preserved exactly, in Spark's number format.
    """
    df.select(*[nan_to_null(field).alias(field.name) for field in df.schema]).write.csv(
        validate_overwrite_path(df.sparkSession, path),
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_csv``. Only empty fields and values that fail to cast become null.

    Each file is well formed and was written by one task, so Spark's built-in reader (one task per file) is sufficient.
    """
    raw_df = spark.read.csv(
        path, _string_schema(schema.names), lineSep="\n", **_READER_OPTIONS
    )
    return raw_df.select(
        *[_parse_exported_value(field).alias(field.name) for field in schema]
    )


def _parse_exported_value(field: StructField) -> Column:
    text = named(field.name)
    lenient_cast = text.try_cast(field.dataType)
    if not isinstance(field.dataType, (NumericType, BooleanType)):
        return lenient_cast
    return when(text.isin("Infinity", "-Infinity"), lenient_cast).otherwise(
        cast_field(text, field.dataType)
    )


def _string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record, with its ``file``, starting ``line_no`` and raw ``record_text``."""
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
        opens_quoted_field(col("value")).alias("opens"),
        continues_quoted_field(col("value")).alias("stays_open"),
        ends_record(col("value")).alias("closes"),
    )
    blocks = materialize(_describe_blocks(lines))
    numbered = lines.join(blocks, ["file", "block"]).withColumn(
        "line_no", col("place") + col("line_shift")
    )
    records = (
        numbered if blocks.filter("has_open_line").isEmpty() else _join_lines(numbered)
    )
    text = col("text")
    text_without_cr = when(
        text.endswith("\r"), text.substr(lit(1), length(text) - 1)
    ).otherwise(text)
    return records.select("file", "line_no", text_without_cr.alias("record_text"))


def _describe_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per file block, with its line number offset and which lines continue an earlier block's record."""
    opens = col("opens")
    stays_open = col("stays_open")
    position = col("place")
    reset_position = when(opens == stays_open, position)
    # Most lines do not affect the quote state and are counted map-side; only the other lines' flags are shuffled.
    transition_position = when(opens | ~stays_open, position).alias("at")
    flags = lines.groupBy(
        "file", "block", opens, stays_open, "closes", transition_position
    ).agg(count("*").alias("lines"), F.min(position).alias("place"))
    provisional_flags = _ignore_unclosed_quotes(
        flags,
        Window.partitionBy("file", "block").orderBy(position.desc()),
        at_the_end=True,
    )
    summaries = provisional_flags.groupBy("file", "block").agg(
        F.sum("lines").alias("lines"),
        F.min(position).alias("first_place"),
        min_by("closes", when(~stays_open, position)).alias("closes"),
        bool_or(opens).alias("has_open_line"),
        F.min(when(~stays_open, position)).alias("first_closing"),
        F.max(reset_position).alias("decided_at"),
        max_by(opens, reset_position).alias("decided"),
        collect_list(when(opens & ~stays_open, position)).alias("reversals"),
    )
    toggles_since_reset = F.filter(
        "reversals", lambda pos: pos > coalesce("decided_at", lit(-1))
    )
    is_toggled = size(toggles_since_reset) % 2 == 1
    # A block changes the quote state like a single line, but ends inside quotes only if a later block closes them.
    following_window = (
        Window.partitionBy("file")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_closed_later = coalesce(
        last("closes", ignorenulls=True).over(following_window), lit(False)
    )
    transitions = {
        "opens": is_closed_later & (coalesce("decided", lit(False)) != is_toggled),
        "stays_open": is_closed_later & (coalesce("decided", lit(True)) != is_toggled),
    }
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_record = ~col("continues") | col("first_closing").isNotNull()
    start_block = F.max(when(starts_record, col("block"))).over(preceding_window)
    return _mark_continuations(summaries.withColumns(transitions), file_window).select(
        "file",
        "block",
        "has_open_line",
        "first_closing",
        when(col("continues"), start_block).alias("owner"),
        (
            coalesce(F.sum("lines").over(preceding_window), lit(0))
            + 1
            - col("first_place")
        ).alias("line_shift"),
    )


def _ignore_unclosed_quotes(
    lines: DataFrame, reverse_window: WindowSpec, at_the_end: bool
) -> DataFrame:
    """Clear a line's ``opens`` flag unless the next line that exits the quoted field ends the record properly.

    ``at_the_end`` is the default used when no such line follows in the window.
    """
    following_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_closed_later = last(
        when(~col("stays_open"), col("closes")), ignorenulls=True
    ).over(following_window)
    return lines.withColumn(
        "opens", col("opens") & coalesce(is_closed_later, lit(at_the_end))
    )


def _mark_continuations(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a ``continues`` flag for lines or blocks that start inside quotes. It is false for each window's first row.

    ``opens`` and ``stays_open`` indicate whether a row ends inside quotes when it starts outside or inside them,
    respectively. Each row therefore resets the quote state to a fixed value, preserves it or toggles it. The current
    state is derived from the last reset and the parity of the toggles since.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_toggles = transitions.withColumn(
        "_reversals", count(when(opens & ~stays_open, 1)).over(preceding_window)
    )
    reset_offset = when(opens == stays_open, opens.cast("int") - col("_reversals"))
    state = coalesce(
        last(reset_offset, ignorenulls=True).over(preceding_window), lit(0)
    ) + col("_reversals")
    return with_toggles.withColumn("continues", state % 2 == 1).drop("_reversals")


def _join_lines(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with one shuffle by block, assigning each record to the block it starts in."""
    continues_prior_record = col("first_closing").isNull() | (
        col("place") <= col("first_closing")
    )
    start_block = coalesce(when(continues_prior_record, col("owner")), "block")
    assigned_lines = lines.select(
        "file",
        start_block.alias("home"),
        "line_no",
        "text",
        "opens",
        "stays_open",
        "closes",
    )
    reverse_window = Window.partitionBy("file", "home").orderBy(desc("line_no"))
    block_window = Window.partitionBy("file", "home").orderBy("line_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_line = F.max(when(~col("continues"), col("line_no"))).over(running_window)
    return (
        _mark_continuations(
            _ignore_unclosed_quotes(assigned_lines, reverse_window, at_the_end=False),
            block_window,
        )
        .withColumn("first_line", first_line)
        .groupBy("file", "home", "first_line")
        .agg(
            array_join(
                sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
            ).alias("text")
        )
        .withColumnRenamed("first_line", "line_no")
    )
