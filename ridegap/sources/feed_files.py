"""Raw timetable files held whole in a text column: parsed, aligned by column name and profiled.

Records are found by pattern, so commas, quotes and line breaks inside quoted fields belong
to the value. A file is one row and is parsed in one task; everything after that works on
single records and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap.session import save_table

# A field in double quotes, in which a quote is doubled, or any text without comma or line end.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\r?\n|\r?$)|(?:[^,\r\n]|\r(?!\n|$))*+)'
RECORD = rf"\n({FIELD}(?:,{FIELD})*+)"
FEED = "feed"


def read_feed_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``feed, file_name, content`` of every text file in the folders, named by folder."""
    files = spark.read.text([f"{f.rstrip('/')}/*.txt" for f in folders], wholetext=True)
    path = F.split(F.col("_metadata.file_path"), "/")
    return files.select(
        F.url_decode(F.element_at(path, -2)).alias(FEED), F.url_decode(F.element_at(path, -1)).alias("file_name"), F.col("value").alias("content")
    )


def fields(record: Column) -> Column:
    """The record's values: quotes around a field removed, empty fields null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    plain = F.transform(
        found,
        lambda f: F.when(f.rlike('(?s)^".*"$') & (F.length(f) > 1), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.transform(plain, lambda f: F.nullif(f, F.lit("")))


def parse_files(files: DataFrame) -> DataFrame:
    """``feed, table_name, header, records`` per file; ``records`` are still text.

    A leading byte-order mark and empty lines are no content. A file without any record has
    no row.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace("content", r"^\uFEFF", ""))
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(1)), lambda r: r != "")
    parsed = files.select(FEED, F.regexp_replace("file_name", r"\.txt$", "").alias("table_name"), records.alias("records"))
    return parsed.where(F.size("records") > 0).select(
        FEED, "table_name", fields(F.get("records", F.lit(0))).alias("header"), F.slice("records", 2, F.size("records")).alias("records")
    )


def feed_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """One table per kind of file, all feeds together, every value text.

    Columns are aligned by name and null where a feed lacks them. Names that differ in case
    alone share a column, as table formats don't tell them apart; a column that is itself
    called ``feed`` becomes ``feed_value``.
    """
    names = parsed.select("table_name", F.explode("header").alias("name")).where("name IS NOT NULL").distinct()
    columns: dict[str, dict[str, set[str]]] = {}
    # One row per kind of file and column: as many as timetables have columns.
    for r in names.orderBy("table_name", "name").collect():
        columns.setdefault(r.table_name, {}).setdefault(r.name.lower(), set()).add(r.name)
    rows = parsed.select(FEED, "table_name", "header", F.explode("records").alias("record"))
    rows = rows.select(FEED, "table_name", "header", fields(F.col("record")).alias("fields"))

    def value(name: str) -> Column:
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    return {
        table: rows.where(F.col("table_name") == table).select(
            FEED,
            *[F.coalesce(*map(value, sorted(same))).alias("feed_value" if key == FEED else min(same)) for key, same in own.items()],
        )
        for table, own in columns.items()
    }


def profile_columns(parsed: DataFrame) -> DataFrame:
    """What each column of each feed's files holds: rows, filled and distinct values, extremes.

    Values are counted per distinct value first, so a column with one value throughout costs
    one row per task, and no task gathers a column's values.
    """
    keys = [FEED, "table_name", "column_name"]
    named = F.filter(F.array_distinct("header"), lambda n: n.isNotNull())
    found = parsed.select(FEED, "table_name", F.explode(named).alias("column_name"), F.size("records").cast("long").alias("row_count"))
    rows = parsed.select(FEED, "table_name", "header", F.explode("records").alias("record"))
    pairs = F.arrays_zip(F.col("header").alias("column_name"), fields(F.col("record")).alias("value"))
    # Of columns with the same name the first counts.
    first = F.filter(pairs, lambda p, i: F.array_position("header", p["column_name"]) == i + 1)
    values = rows.select(FEED, "table_name", F.inline(first)).where("column_name IS NOT NULL AND value IS NOT NULL")
    distinct = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    held = distinct.groupBy(*keys).agg(
        F.sum("n").alias("filled"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.col("n") * F.length("value")).alias("characters"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "distinct_values", "characters")]
    return found.join(held, keys, "left").select(*keys, "row_count", *counts, "min_value", "max_value")


def load_feed_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/<kind of file>`` for every kind of file and return the columns' profile."""
    parsed = save_table(parse_files(files))
    for table, df in feed_tables(parsed).items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}")
    return profile_columns(parsed)
