"""The CSV dialect of all exports: UTF-8, a header, ';', CRLF, and null as an empty field."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from lendscope.sources.files import Location

SEPARATOR = ";"
RECORD_TERMINATOR = "\r\n"

# monotonically_increasing_id stores the row number within each partition in the low 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder with one CSV file per partition.

    Records are built with expressions, because Spark's CSV writer would corrupt the data by
    replacing every line feed inside a value with the CRLF record terminator.
    """
    header = _format_record([_quote_if_needed(lit(name)) for name in df.columns])
    record = _format_record(
        [_format_field(df[i], field.dataType) for i, field in enumerate(df.schema)]
    )
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) == 0
    )
    observation = Observation()
    # Calling observe() first also stops Spark from assigning ids to literal rows before partitioning.
    lines_df = df.observe(observation, count("*").alias("records")).select(
        concat_ws(RECORD_TERMINATOR, when(is_first_in_partition, header), record)
    )
    lines_df.write.options(lineSep=RECORD_TERMINATOR, maxRecordsPerFile=0).text(path)

    spark = df.sparkSession
    for name in Location(spark, path).children():
        if name.endswith(".txt"):
            Location(spark, f"{path}/{name}").rename(
                f"{path}/{name.removesuffix('.txt')}.csv"
            )
    if not observation.get["records"]:
        header_text = spark.range(1).select(header).first()[0]
        Location(spark, f"{path}/header.csv").create_text(
            header_text + RECORD_TERMINATOR
        )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv``. Empty strings are read as null."""
    return spark.read.csv(
        path,
        schema,
        sep=SEPARATOR,
        lineSep=RECORD_TERMINATOR,
        header=True,
        escape='"',
        multiLine=True,
    )


def _format_record(fields: list[Column]) -> Column:
    record = concat_ws(SEPARATOR, *fields)
    # Quote an empty single-field record, or readers would skip it as a blank line.
    return when(record == "", '""').otherwise(record) if len(fields) == 1 else record


def _format_field(value: Column, data_type: DataType) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    skip_quoting = isinstance(
        data_type, NumericType | BooleanType | DateType | TimestampNTZType
    )
    return text if skip_quoting else _quote_if_needed(text)


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(f'[{SEPARATOR}"\r\n]'), quoted).otherwise(text)
