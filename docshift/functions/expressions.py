"""Column expressions shared by the operators.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type used for exact money sums: wide enough for any realistic total.
MONEY_SUM = T.DecimalType(38, 6)


def with_single_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Every row of ``df`` followed by the columns of ``one``, a frame of exactly one
    row such as a global aggregate.  ``one`` is broadcast: its size is one row
    whatever the data size, so ``df`` is never shuffled for it."""
    return df.join(F.broadcast(one), how="left")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str, data_type: T.DataType) -> Column:
    """Treat NaN in floating-point columns as null; other types pass through."""
    c = col_of(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def logical_bytes(c: Column | str, data_type: T.DataType) -> Column:
    """Logical size of one cell: UTF-8 length of a string, the summed lengths of a
    list of strings, 8 for any other non-null scalar and 0 for null."""
    c = col_of(c)
    if isinstance(data_type, T.StringType):
        return F.coalesce(F.octet_length(c).cast("long"), F.lit(0).cast("long"))
    if isinstance(data_type, T.ArrayType):
        lengths = F.aggregate(
            c, F.lit(0).cast("long"),
            lambda acc, x: acc + F.coalesce(F.octet_length(x).cast("long"), F.lit(0).cast("long")),
        )
        return F.coalesce(lengths, F.lit(0).cast("long"))
    return F.when(c.isNotNull(), F.lit(8).cast("long")).otherwise(
        F.lit(0).cast("long")
    )


def row_bytes(schema: T.StructType) -> Column:
    """Logical size of a whole row: the sum of its cells' logical sizes."""
    parts = [logical_bytes(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields]
    if not parts:
        return F.lit(0).cast("long")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def safe_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded half up, 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        F.round(numerator.cast("double") / denominator.cast("double"), digits)
    )


def hash_draw(seed: int, field: str, keys: list[Column], low: int, high: int) -> Column:
    """A repeatable pseudo-random integer in [low, high] for each row.

    The draw is a hash of the seed, a field label and the row's key, so it does not
    depend on partitioning, task order or cluster size.
    """
    span = high - low + 1
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return (F.pmod(h, F.lit(span)) + F.lit(low)).cast("long")


def title_case_letter_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the
    rest, leaving other characters unchanged ('tools-hardware 2nd' -> 'Tools-Hardware 2Nd').

    Unlike ``initcap``, a run starts after any non-letter, not only after a space.
    """
    chars = F.split(col_of(c), "")

    def cased(ch: Column, i: Column) -> Column:
        prev = F.when(i > 0, F.element_at(chars, i))
        starts_run = prev.isNull() | ~prev.rlike(r"^\p{L}$")
        return F.when(starts_run, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(
        col_of(c).isNotNull(),
        F.array_join(F.transform(chars, cased), ""),
    )


# Text that names a real calendar date and time: 'YYYY-MM-DD HH:MM:SS' or with a 'T'.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def parse_timestamp_text(c: Column | str) -> Column:
    """Timestamp of 'YYYY-MM-DD HH:MM:SS' (space or T), null for anything else,
    including impossible dates and times."""
    c = col_of(c)
    return F.when(
        c.rlike(_TIMESTAMP_TEXT),
        c.try_cast("timestamp_ntz"),
    )


def parse_date_text(c: Column | str) -> Column:
    """Date of exactly 'YYYY-MM-DD' naming a real calendar day, else null."""
    c = col_of(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def mongo_date(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """A date or timestamp as extended JSON: {"$date": {"$numberLong": "<ms since epoch>"}}.

    Dates are midnight UTC; wall-clock timestamps are read as UTC."""
    c = col_of(c)
    if isinstance(data_type, T.TimestampNTZType):
        millis = F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000) + (
            F.hour(c) * 3_600_000 + F.minute(c) * 60_000 + (F.second(c) * 1000).cast("long")
        )
    elif isinstance(data_type, T.TimestampType):
        millis = F.unix_millis(c)
    else:
        millis = F.unix_date(c).cast("long") * F.lit(86_400_000)
    return F.when(
        c.isNotNull(),
        F.struct(F.struct(millis.cast("string").alias("$numberLong")).alias("$date")),
    )


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum of double amounts (null when none), rounded to cents."""
    return F.round(F.sum(col_of(c).cast(MONEY_SUM)), 2)
