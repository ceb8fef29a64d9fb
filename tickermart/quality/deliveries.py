"""Data quality checks on incoming files and batches before they are merged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickermart.functions.fields import (
    HEADER_TYPES,
    TICKER_HEADER,
    DEFAULT_PARSE_OPTIONS,
    split_fields,
)
from tickermart.functions.keys import all_not_null
from tickermart.operators.daily import replace_nan_prices
from tickermart.operators.keyed import join_aggregate
from tickermart.operators.lines import defect, parse_bars
from tickermart.operators.pinning import pin
from tickermart.schemas import BAR_KEY, PRICES
from tickermart.scratch import checkpoint
from tickermart.sources.folder import PRICE_FILE_PATTERN, folder_lines, list_files

_LINE_STATUSES = ("damaged", "null_key", "matched", "new")


def infer_schemas(
    spark: SparkSession, folder: str, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Infer each price file's schema to detect schema drift, returning one row per header field.

    `inferred_type` is 'bigint' if every value is an integer, 'double' if every value is numeric or missing,
    and 'string' otherwise. `expected` is true if the standard header has the same name at that position.
    """
    field = F.col("field")
    is_missing = DEFAULT_PARSE_OPTIONS.is_missing(
        field, F.col("column_name") == TICKER_HEADER
    )
    with folder_lines(spark, folder, pattern) as lines_df:
        # Include the header line with null fields so that header-only files still report their columns.
        column_stats_df = checkpoint(
            lines_df.withColumn(
                "fields", F.when(~F.col("is_header"), split_fields(F.col("line")))
            )
            .selectExpr(
                "file",
                "is_header",
                "fields",
                "posexplode(header) AS (index, column_name)",
            )
            .withColumn("field", F.expr("get(fields, index)"))
            .groupBy("file", "index", "column_name")
            .agg(
                F.expr("count_if(NOT is_header) AS n_lines"),
                (F.count_if(is_missing) - 1).alias("n_null"),
                F.count(DEFAULT_PARSE_OPTIONS.parse(field, "bigint")).alias(
                    "n_integers"
                ),
                F.count(DEFAULT_PARSE_OPTIONS.parse(field, "double")).alias(
                    "n_numbers"
                ),
            )
        )
    return column_stats_df.select(
        "file",
        F.expr("index + 1 AS position"),
        "column_name",
        F.expr("""CASE WHEN n_lines = 0 THEN 'string'
                    WHEN n_integers = n_lines THEN 'bigint'
                    WHEN n_numbers + n_null = n_lines THEN 'double'
                    ELSE 'string' END AS inferred_type"""),
        "n_null",
        F.get(F.lit(list(HEADER_TYPES)), "index")
        .eqNullSafe(F.col("column_name"))
        .alias("expected"),
    )


def audit_files(
    folder: str, staging_df: DataFrame, pattern: str = PRICE_FILE_PATTERN
) -> DataFrame:
    """Count the lines in each price file that are malformed, have a null key, match staging or are new."""
    spark = staging_df.sparkSession
    staging_keys_df = (
        staging_df.select(*BAR_KEY).distinct().withColumn("match", F.lit("matched"))
    )
    files_df = list_files(spark, folder, pattern).where("tipo = '1'").select("file")
    with folder_lines(spark, folder, pattern) as lines_df:
        source_keys_df = parse_bars(lines_df).select(
            "file", *BAR_KEY, defect().alias("defect")
        )
        line_status_df = join_aggregate(
            source_keys_df, staging_keys_df, BAR_KEY
        ).selectExpr(
            "file",
            "coalesce(defect, match, 'new') AS fate",
            "if(defect IS NULL, date, NULL) AS date",
        )
        return checkpoint(
            line_status_df.unionByName(files_df, allowMissingColumns=True)
            .groupBy("file")
            .agg(
                F.expr("count(fate) AS n_lines"),
                *(
                    F.expr(f"count_if(fate = '{status}') AS n_{status}")
                    for status in _LINE_STATUSES
                ),
                F.expr("min(date) AS first_date"),
                F.expr("max(date) AS last_date"),
            )
        )


def find_duplicate_keys(batches_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Find duplicate keys within each batch. A merge inserts duplicates for new keys and fails on existing ones."""
    batch_key = ["batch_no", *BAR_KEY]
    duplicate_keys = pin(
        batches_df.where(all_not_null(BAR_KEY))
        .groupBy(batch_key)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "in_earlier_batch",
            F.min("batch_no").over(Window.partitionBy(*BAR_KEY)) < F.col("batch_no"),
        )
        .where("n_rows > 1")
    )
    price_set_counts_df = (
        replace_nan_prices(duplicate_keys.narrow(batches_df, batch_key))
        .groupBy(batch_key)
        .agg(F.count_distinct(F.struct(*PRICES)).alias("n_price_sets"))
    )
    staging_counts_df = (
        duplicate_keys.narrow(staging_df, BAR_KEY).groupBy(*BAR_KEY).count()
    )
    return (
        duplicate_keys.rows.join(price_set_counts_df, batch_key)
        .join(staging_counts_df, list(BAR_KEY), "left")
        .selectExpr(
            *batch_key,
            "n_rows",
            "n_price_sets",
            "coalesce(count, 0) AS stored_rows",
            "in_earlier_batch",
        )
    )
