"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most ``max_epochs`` times. The
common level rises until the targets ``min(max_epochs * size, level * weight)`` fill
the budget; what a capped source can't take goes to the others in proportion to their
weights. A document then appears once per whole epoch of its source, and a seeded
choice of the documents once more for the fraction that is left, until no other document fits.

Only DataFrame functions are used. Per source, one row of figures is kept; documents
are never ranked within a source: 4,096 hash ranges per source are summed, and only the
documents of the one range where a step of the choice ends are ordered.

Defined cases: a null text has size 0; a null source is a source of its own, last in
order; a source without words has target 0; repeated rows share one draw, so they are
taken together; of documents without words the fraction takes its share; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.draws import hash64
from featurelab.functions.ranking import global_index
from featurelab.session import cut_lineage, with_small_side
from featurelab.sources.tables import read_table

STEPS = "array<struct<most:double,end:long,single:long>>"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words (runs without ASCII white space) of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def measured(docs: DataFrame, seed: int = 17) -> DataFrame:
    """(row, source, size, draw, span) per document: ``row`` holds all its columns, ``span`` is the draw's hash range."""
    draw = hash64(seed, F.col("doc_id"), F.col("text"))
    return docs.select(
        F.struct("*").alias("row"), F.col("source").alias("source"), word_count("text").alias("size"), draw.alias("draw"),
    ).withColumn("span", F.shiftright("draw", 52))


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Append ``weight``: the values of ``cycle`` in turn over the sources by code point, null last."""
    placed = global_index(sources, [F.col("source").isNull(), F.col("source")], "place")
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return placed.withColumn("weight", F.get(values, (F.col("place") % len(cycle)).cast("int"))).drop("place")


def fill_targets(sources: DataFrame, max_epochs: float = 3.0, budget: float | None = None) -> DataFrame:
    """Append ``target`` to (source, source_size, weight); the budget defaults to the size of all sources."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = budget if budget is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped_before = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        got = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("capped"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.sum(full.cast("long")).alias("n"),
        ).first()
        if not got["open"] or got["n"] == capped_before:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level, capped_before = (total - got["capped"]) / got["open"], got["n"]


def repetition_plan(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and which documents are taken once more.

    ``docs`` is what :func:`together` returns. The fraction of an epoch is filled in ``steps`` until no other
    document fits. A step passes over documents larger than what is missing and takes the others in the order of
    their draws up to the first that no longer fits; after the first step, a single document that
    fills more than half of what is missing goes before. So each later step at least halves it, and there are few.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = cut_lineage(targets.withColumn("whole", F.floor(epochs)).withColumn("share", epochs - F.col("whole")).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("steps", F.array().cast(STEPS)))
    upto = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    least = 0.0
    while True:
        rest = _join(docs, plan.select("source", "missing", "steps"), "source").where(
            (F.col("size") > 0) & (F.col("size") <= F.col("missing")) & ~_in_steps(F.col("size")))
        spans = rest.groupBy("source", "span", "missing").agg(F.sum("size").alias("words"), F.max(F.struct("size", "draw")).alias("largest"))
        over = F.sum("words").over(upto) - F.col("missing")
        now = cut_lineage(spans.withColumn("over", over).groupBy("source", "missing").agg(
            F.sum("words").alias("words"), F.max("largest").alias("largest"),
            F.min(F.when(F.col("over") > 0, F.struct("span", (F.col("words") - F.col("over")).alias("left")))).alias("last"),
        ).withColumn("single", F.lit(least > 0) & (F.col("largest.size") > F.col("missing") * least)))
        if not now.limit(1).count():
            return plan.drop("missing")
        ends = now.where("not single and last is not null").select("source", F.col("last.span").alias("last_span"), F.col("last.left").alias("left"))
        summed = _join(rest, ends, "source").where("span = last_span").withColumn("sum", F.sum("size").over(in_order))
        ends = summed.where("sum > left").groupBy("source").agg(F.min(F.struct("draw", (F.col("left") - F.col("sum") + F.col("size")).alias("gap"))).alias("end"))
        step = F.struct(F.col("missing").alias("most"), F.col("end.draw").alias("end"), F.when(F.col("single"), F.col("largest.draw")).alias("single"))
        gap = F.when(F.col("single"), F.col("missing") - F.col("largest.size")).otherwise(F.coalesce("end.gap", F.col("missing") - F.col("words")))
        taken = _join(now, ends, "source", "left").select("source", gap.alias("gap"), step.cast(STEPS[6:-1]).alias("step"))
        plan = cut_lineage(_join(plan, taken, "source", "left").select(
            *[c for c in plan.columns if c not in ("missing", "steps")], F.coalesce("gap", "missing").alias("missing"),
            F.when(F.col("step").isNull(), F.col("steps")).otherwise(F.concat("steps", F.array("step"))).alias("steps")))
        least = 0.5


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Null-safe join on ``key`` with a right side of one row per source."""
    side = with_small_side(right.withColumnRenamed(key, "_key").drop(*[c for c in right.columns if c != key and c in left.columns]))
    return left.join(side, F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")


def _in_steps(size: Column) -> Column:
    """One of the plan's steps takes the document of ``size`` words."""
    draw = F.col("draw")
    return F.exists("steps", lambda s: F.when(s["single"].isNotNull(), draw == s["single"]).otherwise(
        (size <= s["most"]) & (s["end"].isNull() | (draw < s["end"]))))


def _taken_once_more(size: Column) -> Column:
    """The plan takes the row, whose repeats have ``size`` words together, in the fraction of an epoch that follows the whole ones."""
    return F.when(size > 0, _in_steps(size)).otherwise(F.col("draw") / F.lit(2.0**64) + 0.5 < F.col("share"))


def together(docs: DataFrame) -> DataFrame:
    """(source, span, draw, size, n) of what :func:`measured` returns: repeated rows as one document with the words of all."""
    return docs.groupBy("source", "span", "draw").agg(F.sum("size").alias("size"), F.count("*").alias("n"))


def with_copies(docs: DataFrame, units: DataFrame, plan: DataFrame) -> DataFrame:
    """Append ``copies`` (times that the mix repeats the document), ``source_size`` and ``target``."""
    repeated = with_small_side(units.where("n > 1").select(F.col("source").alias("_source"), F.col("draw").alias("_draw"), F.col("size").alias("_size")))
    same = (F.col("draw") == F.col("_draw")) & F.col("source").eqNullSafe(F.col("_source"))
    taken = _taken_once_more(F.coalesce("_size", "size"))
    return _join(docs.join(repeated, same, "left"), plan, "source").withColumn("copies", F.col("whole") + taken.cast("long"))


def mixture(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(row, size, source_size, target, copies) per document."""
    rows = measured(docs, seed)
    units = cut_lineage(together(rows))
    sources = cyclic_weights(units.groupBy("source").agg(F.sum("size").alias("source_size")), cycle)
    return with_copies(rows, units, repetition_plan(units, fill_targets(sources, max_epochs)))


def mixed_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    mix = mixture(docs, max_epochs, seed).where(F.col("copies") > 0)
    return mix.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all documents takes from each, next to its source's size and target."""
    return mixture(read_table(spark, base, "documents").select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("size") * F.col("copies")).cast("long").alias("taken"),
    )
