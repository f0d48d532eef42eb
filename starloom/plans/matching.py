"""Merchant name matching: names that denote one business despite accents,
legal-form suffixes, punctuation or small typos get one cluster.

Names are folded to a match key (accents removed, lower case, punctuation and
legal forms dropped). Keys of at least ``TYPO_MIN_LENGTH`` characters are
also linked through their one-character deletions, so two keys within a
couple of edits share a link. Clusters are the connected components of names
over these links; no pair of names is ever enumerated.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.graph import component_sizes, connected_components
from starloom.plans.feed import kept_rows, load_feed

# The worker-side functions of this module travel with the job, so executors
# need no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words naming a legal form or a family firm, dropped from match keys.
LEGAL_FORMS = ("inc", "incorporated", "llc", "ltd", "limited", "co", "corp", "corporation", "company",
               "group", "plc", "gmbh", "ag", "sa", "and", "sons", "partners")
# In a shorter name, one letter more or less makes another name, not a typo.
TYPO_MIN_LENGTH = 5


def fold_text(s: str | None) -> str | None:
    """Text with diacritics removed (NFKD, combining marks dropped)."""
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))


def fold_batch(names: pd.Series) -> pd.Series:
    """``fold_text`` over an Arrow batch of names."""
    return names.map(fold_text)


def fold_accents(name: Column) -> Column:
    """Vectorized accent folding of a text column."""
    return F.pandas_udf(fold_batch, "string")(name)


def match_key(name: Column) -> Column:
    """Folded, lower-cased name without punctuation or legal-form words."""
    t = F.lower(fold_accents(name))
    t = F.regexp_replace(t, "&", " and ")
    t = F.regexp_replace(t, r"(?U)[^\w]+", " ")
    words = F.filter(F.split(F.trim(t), " +"), lambda w: ~w.isin(*LEGAL_FORMS) & (F.length(w) > 0))
    return F.array_join(words, " ")


def deletion_variants(key: Column) -> Column:
    """The key itself and, unless it is very short, every string with one character removed.

    Digits and words of one letter stay: they tell branches apart, and are no typos.
    """
    around = F.concat(F.lit(" "), key, F.lit(" "))
    letters = F.filter(F.sequence(F.lit(1), F.length(key)),
                       lambda i: ~key.substr(i, F.lit(1)).rlike("[0-9]") & ~around.substr(i, F.lit(3)).rlike("^ . $"))
    dels = F.transform(letters, lambda i: F.concat(key.substr(F.lit(1), i - 1), key.substr(i + 1, F.length(key))))
    return F.when(F.length(key) >= TYPO_MIN_LENGTH, F.array_union(F.array(key), dels)).otherwise(F.array(key))


def cluster_names(names: DataFrame, name_col: str = "merchant", rows_col: str = "rows") -> DataFrame:
    """Per distinct name: its key, cluster id (smallest name), size and canonical name."""
    keyed = names.withColumn("match_key", match_key(F.col(name_col)))
    links = keyed.select(name_col, F.explode(deletion_variants(F.col("match_key"))).alias("_link"))
    comp = connected_components(keyed.select(name_col), links, name_col, "_link", "cluster_id")
    sized = component_sizes(comp, "cluster_id", "cluster_size")
    j = keyed.join(sized, name_col)
    # The most frequent name of a cluster (ties: smallest), as a combinable aggregate.
    canon = j.groupBy("cluster_id").agg(
        F.min_by(name_col, F.struct(-F.col(rows_col), F.col(name_col))).alias("canonical_name"))
    return j.join(canon, "cluster_id").select(name_col, "match_key", "cluster_id", "cluster_size",
                                              "canonical_name", rows_col)


def merchant_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of merchant names of the cleaned feed that denote one business."""
    kept = kept_rows(load_feed(spark, tables_dir))
    names = kept.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count(F.lit(1)).alias("rows"))
    return cluster_names(names)
