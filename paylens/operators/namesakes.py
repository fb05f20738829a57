"""Companies that share a registered name with others, counted without listing them in pairs.

A company's namesakes are the union of the companies under each of its names. The size of a
union follows from the sizes of the overlaps (inclusion and exclusion): every company stands
once under each set of its shared names, so one count per set is enough, and a name that
100,000 companies share costs 100,000 rows. Sets double with every name, so for the rare
companies with many shared names their namesakes are listed and counted directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.network import blacklisted_ids
from paylens.plans.output import stored

#: Companies with more shared names than this have their namesakes listed.
MOST_NAMES = 6


def company_names(companies: DataFrame) -> DataFrame:
    """(company_id, name): the distinct names of each company, in lower case with single spaces."""
    name = F.trim(F.regexp_replace(F.lower("company_name"), r"(?U)\s+", " "))
    return companies.where("company_id IS NOT NULL").select("company_id", name.alias("name")).where("name <> ''").distinct()


def company_namesakes(companies: DataFrame, most_names: int = MOST_NAMES) -> DataFrame:
    """(company_id, is_blacklisted, namesakes, blacklisted_namesakes) of companies that share a name.

    namesakes counts the other companies with at least one name in common. Records without
    an id or with a missing or blank name are ignored for names, though not for the blacklist.
    """
    bad = blacklisted_ids(companies).withColumn("bad", F.lit(1))
    names = stored(company_names(companies).join(bad, "company_id", "left").withColumn("bad", F.coalesce("bad", F.lit(0))), "company-names")
    shared = stored(names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name"), "shared-names")
    named = names.join(shared, "name", "left_semi").groupBy("company_id", "bad").agg(F.sort_array(F.collect_list("name")).alias("names"))
    named = stored(named, "shared-names-of-companies")

    counts = _counted_by_sets(named.where(F.size("names") <= most_names))
    many = named.where(F.size("names") > most_names)
    if not many.isEmpty():
        counts = counts.unionByName(_counted_by_listing(many, named))
    total = counts.groupBy("company_id").agg(F.sum("others").alias("namesakes"), F.sum("bad_others").alias("blacklisted_namesakes"))
    return named.select("company_id", F.col("bad").alias("is_blacklisted")).join(total, "company_id")


def _counted_by_sets(named: DataFrame) -> DataFrame:
    """(company_id, others, bad_others): of each company, the others among `named` that share a name with it."""
    # Each non-empty set of a company's names is a number whose bits choose them.
    bits = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("names")).cast("int") - 1)
    chosen = F.transform(bits, lambda b: F.filter("names", lambda _, i: F.getbit(b, i) == 1))
    sets = named.select("company_id", "bad", F.explode(chosen).alias("names"))
    sizes = stored(sets.groupBy("names").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad")).where("n > 1"), "name-set-sizes")
    sign = F.when(F.size("names") % 2 == 1, 1).otherwise(-1)
    # Sets that no other company has add nothing.
    return sets.join(sizes, "names").groupBy("company_id").agg(
        F.sum(sign * (F.col("n") - 1)).alias("others"), F.sum(sign * (F.col("n_bad") - F.col("bad"))).alias("bad_others")
    )


def _counted_by_listing(many: DataFrame, named: DataFrame) -> DataFrame:
    """(company_id, others, bad_others) for pairs of a company of `many` and any other of `named`."""
    one = many.select(F.col("company_id").alias("one"), F.col("bad").alias("one_bad"), F.explode("names").alias("name"))
    other = named.select(F.col("company_id").alias("other"), F.col("bad").alias("other_bad"), F.explode("names").alias("name"))
    pairs = stored(one.join(other, "name").where("one <> other").drop("name").distinct(), "listed-namesakes")
    own = pairs.groupBy(F.col("one").alias("company_id")).agg(F.count(F.lit(1)).alias("others"), F.sum("other_bad").alias("bad_others"))
    # Pairs of two companies of `many` already stand in both directions.
    few = pairs.join(many.select(F.col("company_id").alias("other")), "other", "left_anti")
    return own.unionByName(few.groupBy(F.col("other").alias("company_id")).agg(F.count(F.lit(1)).alias("others"), F.sum("one_bad").alias("bad_others")))
