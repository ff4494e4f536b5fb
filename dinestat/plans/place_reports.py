"""Reports that compare places: one row per restaurant and location, as in
:func:`dinestat.plans.reports.place_directory`."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import tenths
from ..operators.joins import attach, materialize
from ..operators.skyline import unbeaten
from ..operators.typos import one_typo_apart
from .reports import matched_places, place_directory


def misspelt_places(listings: DataFrame) -> DataFrame:
    """Pairs of places that may be one: in one location, with names one typing
    error apart. ``likely_name`` is that of the place with more votes, or else the
    first by code point; the other columns are the other place's."""
    places = matched_places(listings, ["name", "location", "votes"])
    pairs = one_typo_apart(places.select(
        F.col("matched_location").alias("group"), F.col("matched_name").alias("name"),
        F.struct("name", "location", "votes").alias("place"))).select(
        F.col("of_one.place").alias("_one"), F.col("of_two.place").alias("_two"))
    votes = lambda side: F.coalesce(F.col(f"_{side}.votes"), F.lit(-1))
    one_likely = votes("one") >= votes("two")
    likely, other = F.when(one_likely, F.col("_one")).otherwise(F.col("_two")), F.when(one_likely, F.col("_two")).otherwise(F.col("_one"))
    return pairs.select(likely.alias("likely"), other.alias("other")).select(
        "other.location", "other.name", F.col("likely.name").alias("likely_name"), "other.votes",
        F.col("likely.votes").alias("likely_votes"))


def unbeaten_places(listings: DataFrame) -> DataFrame:
    """Per location the places that no other there beats on rating, votes and
    price together. Places without one of the three are left out."""
    shown = ["name", "location", "cuisines", "rate", "votes", "approx_cost"]
    places = materialize(matched_places(listings, shown).where("rate IS NOT NULL AND votes IS NOT NULL AND approx_cost IS NOT NULL").select(
        F.col("matched_location").alias("group"), tenths("rate").alias("tenths"), *shown), "places")
    return unbeaten(places, ["group"], level="tenths", high="votes", low="approx_cost").select(*shown)


def cuisine_bundles(listings: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Sets of two or more cuisines that at least ``min_share`` of the places
    with cuisines offer together, more often than if they were independent: the
    number and share of these places, and how many times the expected share that
    is (``lift``).

    Spark's FP-Growth finds the sets: it prunes whatever holds a rare set, and
    deals the places out by their rarest cuisines.
    """
    items = F.array_distinct(F.filter(F.transform(F.split("cuisines", ","), lambda c: F.trim(c)), lambda c: c != ""))
    places = materialize(matched_places(listings, ["cuisines"]).select(items.alias("items")).where(F.size("items") > 0), "place-cuisines")
    total = places.count()
    least = max(1, -(-Fraction(min_share) * total // 1))  # rounded up, exactly
    # A little less than the share, as the model multiplies it by the total in floating point.
    frequent = materialize(FPGrowth(itemsCol="items", minSupport=(float(least) - 0.5) / max(1, total)).fit(places).freqItemsets,
                           "cuisine-sets")
    share = F.col("places") / total
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("alone"))
    sets = frequent.where(F.size("items") > 1).select(F.sort_array("items").alias("set"), F.col("freq").alias("places"))
    expected = sets.select("set", "places", F.explode("set").alias("item")).join(single, "item").groupBy("set", "places").agg(
        F.sort_array(F.collect_list("alone")).alias("alone"))
    lift = share / F.aggregate("alone", F.lit(1.0), lambda a, b: a * b)
    return expected.select(F.concat_ws(", ", "set").alias("bundle"), F.size("set").cast("long").alias("size"), "places",
                           share.alias("share"), lift.alias("lift")).where(F.col("lift") > 1)


# What places are compared by to estimate a rating, one after the other. The pair
# corrects what location took on of the types that are common there.
LIKENESS = (["location"], ["rest_type"], ["location", "rest_type"], ["cuisines"], ["approx_cost"], ["online_order", "book_table", "categories"])


def expected_ratings(listings: DataFrame, folds: int = 5) -> DataFrame:
    """Every place's rating beside the one that places like it get
    (``expected_rate``, NULL if no other place is rated).

    The places are dealt into ``folds`` parts, and each part is estimated from the
    ratings of the others, so no place's own rating counts for it. An estimate is
    the mean rating plus what is typical of the place's location, type, cuisines,
    price and services in turn, each over what the earlier ones left unexplained.
    How far a small group's mean is trusted follows from the table: the
    differences between a feature's groups against those within them. A feature
    that tells nothing about ratings thus changes nothing.
    """
    fold = F.pmod(F.xxhash64("name", "location"), F.lit(folds))
    places = materialize(place_directory(listings).select(
        "name", "location", "rate", "rest_type", "cuisines", "online_order", "book_table", "approx_cost",
        F.concat_ws("|", "listed_types").alias("categories"), fold.alias("fold")), "places")
    means = places.groupBy("fold").agg(F.sum(tenths("rate")).alias("t"), F.count("rate").alias("n")).collect()
    total, count = sum(m.t or 0 for m in means), sum(m.n for m in means)
    # The mean without a fold; if no other fold has ratings, that without the place itself.
    others = {m.fold: (total - (m.t or 0)) / (10 * (count - m.n)) for m in means if count > m.n}
    known = [F.lit(others.get(i)).cast("double") for i in range(folds)]
    without_own = F.try_divide(total - F.coalesce(tenths("rate"), F.lit(0)),
                               10 * (count - F.col("rate").isNotNull().cast("long")))
    rows = places.select("*", F.posexplode(F.array(*known)).alias("model", "base")).withColumn(
        "left", F.when(F.col("model") != F.col("fold"), F.col("rate") - F.col("base"))).withColumn("estimate", F.lit(0.0))
    for feature in LIKENESS:
        rows = attach(rows, _typical(rows, ["model", *feature]), ["model", *feature], how="left").withColumn(
            "typical", F.coalesce("typical", F.lit(0.0)))
        rows = rows.withColumn("left", F.col("left") - F.col("typical")).withColumn(
            "estimate", F.col("estimate") + F.col("typical")).drop("typical")
    expected = F.coalesce(F.col("base") + F.col("estimate"), without_own)
    return rows.where(F.col("model") == F.col("fold")).select(
        "name", "location", "rate", F.when(expected.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(5.0), expected))).alias("expected_rate"))


def _typical(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``, the first of which is the model, the mean of ``left``
    drawn towards 0, the more the fewer rows it rests on."""
    n, s = F.col("n"), F.col("s")
    groups = materialize(rows.where(F.col("left").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("left").alias("s"), F.sum(F.col("left") * F.col("left")).alias("q")), "group-means")
    spread = groups.groupBy("model").agg(
        F.sum("n").alias("rows"), F.count("*").alias("groups"), F.sum(n * n).alias("squares"),
        F.sum(F.col("q") - s * s / n).alias("inside"), F.sum(s * s / n).alias("across"))
    within = F.greatest(F.lit(0.0), F.try_divide("inside", F.col("rows") - F.col("groups")))
    between = F.try_divide(F.col("across") - (F.col("groups") - 1) * within, F.col("rows") - F.col("squares") / F.col("rows"))
    trust = F.when(F.col("between") > 0, n * F.col("between") / (n * F.col("between") + F.col("within"))).otherwise(0.0)
    # One row per model.
    spread = spread.select("model", within.alias("within"), between.alias("between"))
    return groups.join(F.broadcast(spread), "model").select(*keys, (trust * s / n).alias("typical"))
