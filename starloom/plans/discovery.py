"""What the columns of a feed say about each other: keys, dependencies and references.

These jobs propose or check the keys of a schema from its data. Values are compared
by a 64-bit hash per column; null equals null and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.feed import FEED_COLUMNS, kept_rows, load_feed
from starloom.session import materialize, shuffles_dropped
from starloom.sources.tables import read_table

#: Pairs of rows that are looked at, for each set of columns that is no key, to learn what else is none.
PAIRS = 200
#: Sets of columns checked in one pass over the rows: at most, and over any number of rows.
AT_ONCE, AT_LEAST = 150, 8
#: About so many rows are searched for sets that are no keys before all rows are.
FIRST_ROWS = 200_000
STORED_TABLES = ("card_feed", "wh_customer", "wh_merchant", "wh_date", "wh_transactions")
#: Of a column's rows, the share without a match up to which it is reported as a reference.
ORPHAN_SHARE = 0.1


def hashed_columns(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """A hash of each column's value as h0, h1, ...; null has one of its own."""
    return [F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")).alias(f"h{i}") for i, c in enumerate(columns)]


def kept_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The cleaned feed and its columns without file and row number."""
    columns = [c for c in FEED_COLUMNS if c not in ("src_file", "row_no")]
    return kept_rows(load_feed(spark, tables_dir)).select(*columns), columns


def with_agreement(keys: set[int], agree: int, columns: int) -> set[int]:
    """The smallest sets of columns (as bits) that also tell apart two rows that agree in ``agree``."""
    broken = {k for k in keys if not k & ~agree}
    kept = keys - broken
    longer = {k | 1 << c for k in broken for c in range(columns) if not agree >> c & 1}
    return kept | {k for k in longer if not any(o != k and o & k == o for o in kept | longer)}


def agreements(rows: DataFrame, sets: list[int], columns: int) -> set[int]:
    """Columns in which two rows agree, for some pairs of rows that agree in one of the ``sets``; none if all are keys."""
    members = lambda s: [F.col(f"h{i}") for i in range(columns) if s >> i & 1]
    tried = F.explode(F.array(*[F.struct(F.lit(s).alias("set"), F.xxhash64(*members(s)).alias("value")) for s in sets])).alias("t")
    twice = rows.select("id", tried).groupBy("t.set", "t.value").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    first = F.row_number().over(Window.partitionBy("set").orderBy("value"))
    pairs = materialize(twice.withColumn("n", first).where(F.col("n") <= PAIRS).select("a", "b").distinct(), "agreeing_pairs")
    side = lambda name: rows.select(F.col("id").alias(name), F.array(*[f"h{i}" for i in range(columns)]).alias(f"of_{name}"))
    # At most PAIRS for each of AT_ONCE sets.
    both = side("b").join(F.broadcast(side("a").join(F.broadcast(pairs), "a")), "b")
    same = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("long")), F.lit(0).cast("long"), lambda m, x: m * 2 + x)
    found = {r[0] for r in both.select(same).distinct().collect()}
    return {int(f"{m:0{columns}b}"[::-1], 2) for m in found}


def minimal_keys(df: DataFrame, columns: list[str]) -> list[list[str]]:
    """Every smallest set of columns in which no two rows agree.

    Sets grow only as far as they must. Each is checked over all rows. Where one
    is no key, pairs of rows that it does not tell apart show in which columns they
    agree: no set within those is a key either, so the next sets all reach beyond.

    A part of the rows is searched first. What is no key there is none at all, so
    few sets but the keys themselves are left to check over all rows. The more
    rows, the fewer sets are checked at once: a pass shuffles a row for each.
    """
    n = len(columns)
    with shuffles_dropped(df.sparkSession):
        rows = materialize(df.select(*hashed_columns(df, columns)).withColumn("id", F.monotonically_increasing_id()), "hashed_rows")
        keys, parts = {1 << i for i in range(n)}, rows.count() // FIRST_ROWS
        if parts > 1:
            keys = search_keys(materialize(rows.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0), "first_rows"), keys, n, AT_ONCE)
        keys = search_keys(rows, keys, n, max(AT_LEAST, AT_ONCE // max(1, parts)))
    return [[c for i, c in enumerate(columns) if k >> i & 1] for k in sorted(keys)]


def search_keys(rows: DataFrame, keys: set[int], columns: int, at_once: int) -> set[int]:
    """Of the sets of columns that hold one of ``keys``, the smallest in which no two of ``rows`` agree."""
    checked = set()
    while todo := sorted(keys - checked, key=lambda k: (k.bit_count(), k))[:at_once]:
        found = agreements(rows, todo, columns)
        widest = [a for a in found if not any(a != o and a & o == a for o in found)]
        for agree in widest:
            keys = with_agreement(keys, agree, columns)
        checked |= {k for k in todo if k in keys}
    return keys


def key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a transaction of the cleaned feed."""
    keys = minimal_keys(*kept_feed(spark, tables_dir))
    return spark.createDataFrame([(", ".join(k), len(k)) for k in keys], "key_columns string, column_count int")


def dependencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """For every two columns, how far the first determines the second.

    ``violating_rows`` is the fewest rows to remove until equal values of the
    determinant always go with equal values of the dependent: all but the most
    frequent one for each. So a value of the determinant keeps one row, and more
    only if a pair of values occurs more than once: only such pairs are stored.
    Some columns or pairs of columns are counted at a time, as each shuffles a
    row for every row. Unique columns determine all others, and need no counting.
    """
    names = range(len(columns))
    with shuffles_dropped(df.sparkSession):
        rows = materialize(df.select(*hashed_columns(df, columns)), "hashed_rows")
        total, values = rows.count(), {}
        for some in (names[at:at + AT_LEAST] for at in names[::AT_LEAST]):
            value = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"h{i}").alias("h")) for i in some])).alias("v")
            values |= {r.i: r.n for r in rows.select(value).distinct().groupBy("v.i").agg(F.count(F.lit(1)).alias("n")).collect()}
        shared = [i for i in names if values.get(i, 0) < total]
        pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"h{i}").alias("x"), F.col(f"h{j}").alias("y"))
                 for i in shared for j in shared if i < j]
        repeated = [materialize(rows.select(F.explode(F.array(*pairs[at:at + AT_LEAST])).alias("p")).groupBy("p.i", "p.j", "p.x", "p.y").count()
                                .where("count > 1"), "value_pairs") for at in range(0, len(pairs), AT_LEAST)]
        kept = {(i, j): values[i] for i in shared for j in shared}
        for counts in repeated:
            for first, second, by in (("i", "j", "x"), ("j", "i", "y")):
                most = counts.groupBy("i", "j", by).agg((F.max("count") - 1).alias("more")).groupBy("i", "j").agg(F.sum("more").alias("more"))
                for r in most.collect():  # a row for two columns
                    kept[r[first], r[second]] += r["more"]
    rows_of = lambda i, j: total if i not in shared else values.get(i, 0) if j not in shared else kept[i, j]
    found = [(columns[i], columns[j], total - rows_of(i, j), (total - rows_of(i, j)) / total if total else None, values.get(i, 0))
             for i in names for j in names if i != j]
    return df.sparkSession.createDataFrame(
        found, "determinant string, dependent string, violating_rows bigint, error double, determinant_values bigint")


def functional_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column of the cleaned feed determines each other one."""
    return dependencies(*kept_feed(spark, tables_dir))


def references(tables: dict[str, DataFrame], orphan_share: float = ORPHAN_SHARE) -> DataFrame:
    """Columns whose values nearly all occur in a column of another table.

    The distinct values of all columns are brought together once, by type and
    value. Each then says which columns hold it, and how many rows of each that
    matches; no two columns are ever joined. Columns of type double take no part.
    """
    found = []
    for name, df in tables.items():
        fields = [f for f in df.schema if f.dataType.simpleString() != "double"]
        values = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                                    F.col(f"`{f.name}`").cast("string").alias("value")) for f in fields])
        found.append(df.select(F.explode(values).alias("v")).select("v.*").where("value is not null")
                     .groupBy("table", "column", "type", "value").agg(F.count(F.lit(1)).alias("n")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = materialize(every, "column_values")
    sizes = every.groupBy("table", "column").agg(F.sum("n").alias("value_rows"), (F.sum("n") - F.count(F.lit(1))).alias("ref_surplus"))
    holders = every.groupBy("type", "value").agg(F.collect_list(F.struct("table", "column", "n")).alias("a"))  # one for each column
    matched = (holders.where(F.size("a") > 1).withColumn("b", F.col("a")).select(F.explode("a").alias("a"), "b")
               .select("a", F.explode("b").alias("b")).where("a.table != b.table")
               .groupBy(F.col("a.table").alias("table_name"), F.col("a.column").alias("column_name"),
                        F.col("b.table").alias("ref_table"), F.col("b.column").alias("ref_column")).agg(F.sum("a.n").alias("matched")))
    first = sizes.select(F.col("table").alias("table_name"), F.col("column").alias("column_name"), "value_rows")
    second = sizes.select(F.col("table").alias("ref_table"), F.col("column").alias("ref_column"), "ref_surplus")
    orphans = (F.col("value_rows") - F.col("matched")).alias("orphan_rows")
    return (matched.join(first, ["table_name", "column_name"]).join(second, ["ref_table", "ref_column"])
            .select("table_name", "column_name", "ref_table", "ref_column", "value_rows", orphans, "ref_surplus")
            .where(F.col("orphan_rows") <= orphan_share * F.col("value_rows")))


def foreign_key_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the feed and the stored star refer to columns of other tables, near misses included."""
    return references({t: read_table(spark, tables_dir, t) for t in STORED_TABLES})
