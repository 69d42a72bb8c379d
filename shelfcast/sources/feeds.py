"""Reading the sales feed.

The feed is Parquet with one row per reported sale line.  Rows carry no line
id, so the only stable identity of a row is its position in the input: file
order, several files in path order.  ``read_positioned`` attaches that position
(``row_pos``) from Parquet's own row index, without funnelling rows through a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.measures import clean_quantity

# Declared schema of the sales feed (transactions and test_transactions).
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("internal_store_id", T.StringType()),
        T.StructField("internal_product_id", T.StringType()),
        T.StructField("distributor_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("reference_date", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("gross_value", T.DoubleType()),
        T.StructField("net_value", T.DoubleType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("taxes", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]

# Candidate date columns, in order of preference.
DATE_CANDIDATES = ("transaction_date", "reference_date")

STORE = "internal_store_id"
PRODUCT = "internal_product_id"
PAIR = [STORE, PRODUCT]

# Most input files whose row offsets are broadcast; beyond it a shuffle join.
_MAX_BROADCAST_FILES = 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def resolve_date_column(columns: Sequence[str]) -> str:
    """Name of the column that holds the sale day.

    ``transaction_date`` when the table has it, otherwise ``reference_date``.
    The choice is made once per table, by column name, never per row.
    """
    for name in DATE_CANDIDATES:
        if name in columns:
            return name
    raise ValueError(
        "no date column: the sales table needs transaction_date or reference_date"
    )


def _declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the declared columns that the files hold, with the types they are stored in.

    Ids may be text or numbers and stay as they are; quantities may be any number;
    dates may be dates, timestamps or text.
    """
    stored = spark.read.parquet(path).schema
    fields = [stored[f.name] for f in schema.fields if f.name in stored.names]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def sale_day(col: Column, dtype: T.DataType, fmt: str | None = None) -> Column:
    """The sale day as a timestamp at midnight; fails the job when missing or unparsable."""
    if isinstance(dtype, T.StringType):
        parsed = F.to_date(col, fmt) if fmt else F.to_date(col)
    else:
        parsed = col.cast("date")
    day = parsed.cast("timestamp_ntz")
    return F.when(
        day.isNull(), F.raise_error(F.lit("sale date is missing or cannot be parsed"))
    ).otherwise(day)


def required_id(name: str) -> Column:
    """An id column that fails the job on NULL instead of dropping the row."""
    c = F.col(name)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{name} is missing"))).otherwise(c)


def with_sale_day(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add ``date`` (timestamp at midnight) from the resolved date column."""
    name = resolve_date_column(df.columns)
    return df.withColumn("date", sale_day(F.col(name), df.schema[name].dataType, date_format))


def _prepare(df: DataFrame, date_format: str | None) -> DataFrame:
    """Validate ids, turn NaN quantities into NULL and add the sale day."""
    resolve_date_column(df.columns)
    cols = []
    for name in df.columns:
        if name in PAIR:
            cols.append(required_id(name).alias(name))
        elif name in DATE_CANDIDATES:
            dtype = df.schema[name].dataType
            text = F.try_to_date(name, date_format) if date_format else F.try_to_date(name)
            cols.append((text if isinstance(dtype, T.StringType) else F.col(name).cast("date")).alias(name))
        elif name == "quantity":
            cols.append(clean_quantity(name).alias(name))
        else:
            cols.append(F.col(name))
    return with_sale_day(df.select(*cols), date_format)


def load_transactions(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TRANSACTIONS_SCHEMA,
    date_format: str | None = None,
) -> DataFrame:
    """The sales feed ready for forecasting.

    Reads Parquet with the declared schema, keeps every row (repeats included),
    turns NaN quantities into NULL and adds ``date``.  A missing date column
    fails at once; a NULL or unparsable date, or a NULL id, fails the job when
    the rows are read.  Ids stay text exactly as stored.
    """
    return _prepare(_declared(spark, path, schema), date_format)


def read_positioned(
    spark: SparkSession, path: str, schema: T.StructType | None = TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Read a Parquet table and add ``row_pos``, its 0-based position in input order.

    Input order is file order, several files in path order.  The position is
    Parquet's row index within the file plus the row count of the files
    before it.  The offsets table has one row per file, so its size is bounded
    by the file listing and it is broadcast; the rows themselves never move.
    """
    raw = _declared(spark, path, schema) if schema is not None else spark.read.parquet(path)
    data_cols = [F.col(c) for c in raw.columns]
    files = raw.inputFiles()
    if len(files) <= 1:
        return raw.select(*data_cols, F.col("_metadata.row_index").cast("long").alias("row_pos"))
    rows = raw.select(
        *data_cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    counts = raw.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").count()
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    if len(files) <= _MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return rows.join(offsets, "_file").select(
        *data_cols, (F.col("_offset") + F.col("_row_index")).cast("long").alias("row_pos")
    )


def load_positioned_transactions(
    spark: SparkSession, path: str, date_format: str | None = None
) -> DataFrame:
    """``load_transactions`` plus ``row_pos`` (input position)."""
    return _prepare(read_positioned(spark, path), date_format)
