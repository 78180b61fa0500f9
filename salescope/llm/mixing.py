"""Mixing sources to target weights with Pareto order sampling.

Every source gets a share of the wanted words by its weight, at most a set
number of times its own words.  Within a source each document has an expected
number of copies; the whole part is certain, and the fraction is its inclusion
probability.  Documents are ranked by the odds of a random number divided by
their inclusion odds, and the lowest ranks are taken until the source's
remaining words are reached: a sample of fixed size with unequal
probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 256
"""Ranks are summed in STEPS * STEPS classes, so that a running sum never spans
more than STEPS rows of one source, however large the source."""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(parts: DataFrame, total: str, weight: str, cap: str, share: str, within: list[str]) -> DataFrame:
    """Divide ``total`` among the rows of each group by ``weight``, none above
    its ``cap``; what a capped row can't take goes to the others by weight.

    A row gets the lower of its cap and ``level * weight``, with one level for
    the group.  Rows reach their caps in order of cap per weight.  For each
    row, take the level at which it and all later rows share what the earlier
    caps leave: it rises while rows are capped and falls afterwards, so the
    highest is the group's."""
    order = Window.partitionBy(*within).orderBy(F.col(cap) / F.col(weight), weight, cap)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col(total) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum(weight).over(later)
    levels = parts.withColumn(share, level)
    highest = F.max(share).over(Window.partitionBy(*within))
    return levels.withColumn(share, F.least(highest * F.col(weight), F.col(cap)))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words wanted of every source: ``share`` times all words, divided by
    weight.  Sources take the ``weights`` in turn, ordered by name (code
    points), null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    wanted = F.lit(share) * F.sum("source_size").over(Window.partitionBy())
    parts = totals.select(
        "source", "source_size", turn.alias("weight"), (F.col("source_size") * most).alias("cap"), wanted.alias("wanted")
    )
    return share_out(parts, "wanted", "weight", "cap", "target", []).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    preference: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes every document.

    ``share`` is the size of the mix relative to all words, ``most`` the
    number of copies that no document exceeds, and ``preference`` a column
    with few distinct positive values: documents of twice the preference are
    expected twice as often.

    Returns one row per row of ``docs``: ``id_col``, size (words), source,
    source_size, target (words wanted of the source) and copies.  Null texts
    have size 0 and, like all texts without words, are never taken; documents
    without a source form one source of their own.  The choice depends on
    seed, id and text alone, so it repeats on every run; equal rows are taken
    alike.  Columns named in ``carried`` come back in a struct of that name;
    others are ignored."""
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source).cast("string").alias("source"),
            word_count(F.col(text)).alias("size"),
            (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"),
            # Without an id, the text itself tells documents of equal length apart.
            F.xxhash64(F.lit(seed), F.col(id_col), F.length(text), F.when(F.col(id_col).isNull(), F.col(text))).alias("draw"),
            *([F.struct(*carried).alias("carried")] if carried else []),
        ),
        "mix-sizes",
    )
    expected = stored(expected_copies(sizes, source_targets(sizes, weights, share, most), most), "mix-expected")
    ranked = rank_documents(sizes, expected)
    cuts = stored(rank_cuts(ranked), "mix-cuts")
    drawn = (F.col("rank") < F.col("cut.rank")) | ((F.col("rank") == F.col("cut.rank")) & F.coalesce(F.col("id") <= F.col("cut.id"), F.col("id").isNull()))
    mixed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return mixed.select(
        F.col("id").alias(id_col),
        "size",
        "source",
        "source_size",
        "target",
        (F.col("certain") + F.coalesce(drawn, F.lit(False)).cast("long")).alias("copies"),
        *(["carried"] if carried else []),
    )


def expected_copies(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Copies to expect of a document, by source and preference.  These are
    once more shares of a total (the source's target) with a cap."""
    classes = (
        sizes.groupBy("source", "preference")
        .agg(F.sum("size").alias("class_size"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("class_weight", F.greatest(F.col("preference") * F.col("class_size"), F.lit(1e-9)))
        .withColumn("class_cap", F.col("class_size") * F.lit(float(most)))
    )
    shared = share_out(classes, "target", "class_weight", "class_cap", "class_target", ["source"])
    copies = F.coalesce(F.try_divide("class_target", "class_size"), F.lit(0.0))
    certain = F.floor(copies + 1e-9)
    chance = F.greatest(copies - certain, F.lit(0.0))
    return shared.select(
        "of",
        F.col("preference").alias("liked"),
        "source_size",
        "target",
        certain.cast("long").alias("certain"),
        chance.alias("chance"),
        F.sum(chance * F.col("class_size")).over(Window.partitionBy("of")).alias("wanted"),
    )


def rank_documents(sizes: DataFrame, expected: DataFrame) -> DataFrame:
    """Attach certain copies and the Pareto rank; a document without words or
    without a fraction to draw for has no rank."""
    u = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / float(1 << 53)
    # With odds q = u / (1 - u) * (1 - chance) / chance, q / (1 + q) has the same order and lies between 0 and 1.
    above, below = u * (1 - F.col("chance")), (1 - u) * F.col("chance")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("preference") == F.col("liked"))
    return (
        sizes.join(expected, same, "left")
        .withColumn("rank", F.when((F.col("size") > 0) & (F.col("chance") > 0), above / (above + below)))
        .drop("of", "liked", "draw", "preference")
    )


def rank_cuts(ranked: DataFrame) -> DataFrame:
    """Per source, the last rank (and id) drawn: the one that brings the
    drawn words nearest to those wanted.

    Words are summed by classes of rank.  The class in which the running sum
    reaches the wanted words is found in two steps, and only its documents are
    looked at one by one."""
    drawable = ranked.where("rank is not null").withColumn("fine", F.floor(F.col("rank") * (STEPS * STEPS)))
    fine = stored(drawable.groupBy("source", "fine", "wanted").agg(F.sum("size").alias("words")), "mix-ranks")
    coarse = fine.groupBy("source", F.floor(F.col("fine") / STEPS).alias("coarse"), "wanted").agg(F.sum("words").alias("words"))
    coarse = reached(coarse.withColumn("before", F.lit(0)), "coarse")
    fine = fine.withColumn("coarse", F.floor(F.col("fine") / STEPS)).join(
        coarse.select(F.col("source").alias("of"), F.col("coarse").alias("at"), "before"),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("coarse") == F.col("at")),
    )
    fine = reached(fine, "fine").select(F.col("source").alias("of"), F.col("fine").alias("at"), "before")
    last = drawable.join(fine, F.col("source").eqNullSafe(F.col("of")) & (F.col("fine") == F.col("at")))
    order = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    inside = last.withColumn("taken", earlier + F.col("size") / 2 < F.col("wanted"))
    # If the first document of the class is already one too many, the cut lies at the start of the class.
    start = F.struct((F.col("fine") / (STEPS * STEPS)).alias("rank"), F.lit(None).cast(ranked.schema["id"].dataType).alias("id"))
    cut = F.coalesce(F.max(F.when(F.col("taken"), F.struct("rank", "id"))), F.min(start))
    return inside.groupBy("source").agg(cut.alias("cut")).withColumnRenamed("source", "cut_source")


def reached(sums: DataFrame, step: str) -> DataFrame:
    """The first step of each source at which the running sum of ``words``,
    starting from ``before``, reaches ``wanted``; its ``before`` then holds the
    words of all earlier steps.  If rounding keeps the sum below, the last step."""
    order = Window.partitionBy("source").orderBy(step)
    running = F.col("before") + F.sum("words").over(order)
    summed = sums.withColumn("running", running).withColumn("last", F.max(step).over(Window.partitionBy("source")))
    hit = (F.col("running") >= F.col("wanted")) | (F.col(step) == F.col("last"))
    found = summed.where(hit).withColumn("place", F.row_number().over(order)).where("place = 1")
    return found.withColumn("before", F.col("running") - F.col("words")).select("source", step, "before")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all of ``documents`` at weights 3, 1, 2 by source, half as many
    words again as there are, none more than twice.  Fragments of under 100
    characters are half as likely as other documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    likely = F.when(F.length("text") < 100, 0.5).otherwise(1.0)
    mixed = mix_sources(docs, weights=[3, 1, 2], preference=likely)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
