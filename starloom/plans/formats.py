"""Format rules of text columns, proposed from their values.

A value has three formats, from strict to loose: its digits and letters each told
apart, its digits and letters alike, and runs of either shortened to one. A column's
rule is the strictest format that nearly all of its values share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.csv_feed import UNNAMED, file_order, header_columns
from starloom.session import materialize, new_folder
from starloom.sources.csv import bind_by_header, csv_records, header_lines
from starloom.sources.publish import publish
from starloom.sources.tables import read_table

KINDS = ("exact", "mixed", "short")
#: Share of a column's values, in percent, that a rule must cover.
COVERED = 90


def exact_format(value: Column) -> Column:
    """Every digit as 9 and every letter as a; all else as it is."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}", "a"), "[0-9]", "9")


def looser_formats(exact: Column) -> dict[str, Column]:
    """All three formats of values, from their exact one."""
    return {"exact": exact, "mixed": F.translate(exact, "9a", "xx"),
            "short": F.regexp_replace(F.regexp_replace(exact, "9+", "9"), "a+", "a")}


def format_rules(values: DataFrame) -> DataFrame:
    """Per ``column_name``: the rule's kind and format (null without one), its values, and those that break it.

    ``values`` has column_name and value. Values are counted by exact format first;
    the looser ones are added up from those few rows.
    """
    exact = values.where("value is not null").groupBy("column_name", exact_format(F.col("value")).alias("exact")).agg(F.count(F.lit(1)).alias("n"))
    kinds = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), c.alias("format")) for i, c in enumerate(looser_formats(F.col("exact")).values())]))
    counts = exact.select("column_name", "n", kinds.alias("k")).groupBy("column_name", "k.level", "k.format").agg(F.sum("n").alias("n"))
    totals = exact.groupBy("column_name").agg(F.sum("n").alias("value_count"))
    names = F.array(*map(F.lit, KINDS))
    rules = (counts.join(totals, "column_name").where(F.col("n") * 100 >= F.col("value_count") * COVERED)
             .groupBy("column_name").agg(F.min(F.struct("level", "format", "n")).alias("r")))
    return totals.join(rules, "column_name", "left").select(
        "column_name", F.get(names, F.col("r.level")).alias("rule_kind"), "r.format", "value_count",
        F.when(F.col("r").isNotNull(), F.col("value_count") - F.col("r.n")).otherwise(0).alias("outliers"))


def outliers(values: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``values`` whose format is not that of their column's rule."""
    found = looser_formats(exact_format(F.col("value")))
    own = F.coalesce(*[F.when(F.col("rule_kind") == k, c) for k, c in found.items()])
    return (values.where("value is not null").join(rules.where("rule_kind is not null").select("column_name", "rule_kind", "format"), "column_name")
            .where(own != F.col("format")).select(*values.columns))


def csv_values(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """file_name, column_name and value of every field of CSV files held as lines, and all column names."""
    headers = header_lines(lines, "file_name", "line_no", "line")
    columns = header_columns(headers, file_order(lines), "file_name")
    places = [f"c{i}" for i in range(len(columns))]
    records = csv_records(lines, "file_name", "line_no", "line", "record", "record_line")
    fields = bind_by_header(records, headers, "file_name", "record_line", "record", columns, UNNAMED, places)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(p).alias("value")) for p, c in zip(places, columns)])
    return fields.select("file_name", F.explode(pairs).alias("p")).select("file_name", "p.*"), columns


def column_format_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proposes a format rule for each column of the raw CSV feed, and writes the values that break it."""
    values, columns = csv_values(read_table(spark, tables_dir, "feed_csv_lines"))
    values = materialize(values.where("value is not null"), "csv_values")
    rules = materialize(format_rules(values), "format_rules")
    publish(spark, out_dir or new_folder(spark, "column_format_rules"), {"outliers": outliers(values, rules), "rules": rules})
    every = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(rules, "column_name", "left").select(
        "column_name", "rule_kind", "format", F.coalesce("value_count", F.lit(0)).alias("value_count"), F.coalesce("outliers", F.lit(0)).alias("outliers"))
