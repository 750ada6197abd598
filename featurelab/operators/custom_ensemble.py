"""Greedy ensemble search with vote and score functions supplied by the caller.

``vote(rows, keys)`` gets the predictions of an ensemble (yhat, proba) and returns one
row per ``keys`` with a ``vote``. ``score(rows, keys)`` gets every row that has a target
(y, vote; the vote is null where no member scored the row) and returns one row per
``keys`` with a ``score``. The keys name the ensemble under trial, so one call covers all
candidates of all sets, and both functions are plain DataFrame transformations.

An arbitrary vote cannot be updated from counts, so each step votes anew with every
candidate: rows times members. ``operators.ensemble.greedy_search`` does the majority
vote with accuracy in one pass over the candidates' own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions import draws
from .ensemble import ROW

Rule = Callable[[DataFrame, list[str]], DataFrame]
TIE = 1e-9


def majority_vote(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent label, the smallest on ties."""
    counts = rows.where("yhat is not null").groupBy(*keys, "yhat").agg(F.count("*").alias("n"))
    top = counts.groupBy(*keys).agg(F.max(F.struct("n", (-F.col("yhat")).alias("neg"))).alias("top"))
    return top.select(*keys, (-F.col("top.neg")).alias("vote"))


def mean_proba_vote(n_classes: int) -> Rule:
    """The class with the highest mean probability, the first on ties."""
    def vote(rows: DataFrame, keys: list[str]) -> DataFrame:
        means = F.array(*[F.avg(F.get("proba", F.lit(c))) for c in range(n_classes)])
        first = F.array_position(F.transform("m", lambda v: v >= F.array_max("m") - TIE), True) - 1
        return rows.groupBy(*keys).agg(means.alias("m")).select(*keys, first.cast("int").alias("vote"))
    return vote


def accuracy_score(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Share of rows voted right."""
    return rows.groupBy(*keys).agg(F.avg(_right()).alias("score"))


def class_mean_score(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Share of rows voted right, averaged over the classes of the target."""
    return rows.groupBy(*keys, "y").agg(F.avg(_right()).alias("share")).groupBy(*keys).agg(F.avg("share").alias("score"))


def _right():
    return F.coalesce(F.col("vote") == F.col("y"), F.lit(False)).cast("double")


def random_first(preds: DataFrame, seed: int = 0) -> DataFrame:
    """(data_name, model_name): one model per set, drawn by ``seed``."""
    drawn = F.struct(draws.uniform(seed, "data_name", "model_name"), "model_name")
    return preds.select("data_name", "model_name").distinct().groupBy("data_name").agg(
        F.min_by("model_name", drawn).alias("model_name")
    )


def with_targets(preds: DataFrame) -> DataFrame:
    """Predictions of rows that have a target in any of their predictions; ``y`` is the smallest."""
    known = preds.groupBy(*ROW).agg(F.min("y").alias("y")).where("y is not null")
    return preds.drop("y").join(known, ROW)


def search(preds: DataFrame, vote: Rule, score: Rule, first: DataFrame | None = None,
           max_steps: int | None = None) -> DataFrame:
    """(data_name, step, model_name, score) per added model, one search per set.

    ``preds`` holds one row per (model_name, data_name, row_id), all with a target. The search
    starts from the models in ``first`` (one per set), or empty with score 0. Each step
    adds the unused model with the best score (smallest name on ties) unless that is below the current one.
    """
    preds = session.cut_lineage(preds)
    targets = session.cut_lineage(preds.select(*ROW, "y").distinct())
    models = session.cut_lineage(preds.select("data_name", "model_name").distinct())

    def tried(members: DataFrame, candidates: DataFrame) -> DataFrame:
        alone = candidates.select("data_name", "model_name", F.col("model_name").alias("candidate"))
        teams = members.select("data_name", "model_name").join(alone.drop("model_name"), "data_name").unionByName(alone)
        votes = vote(preds.drop("y").join(session.with_small_side(teams), ["data_name", "model_name"]), [*ROW, "candidate"])
        rows = targets.join(session.with_small_side(alone.drop("model_name")), "data_name")
        return score(rows.join(votes, [*ROW, "candidate"], "left"), ["data_name", "candidate"])

    added = preds.sparkSession.createDataFrame([], "data_name string, step int, model_name string, score double")
    growing = models.select("data_name", F.lit(0.0).alias("current")).distinct()
    step = 0
    while max_steps is None or step < max_steps:
        step += 1
        candidates = first if first is not None and step == 1 else models.join(added, ["data_name", "model_name"], "left_anti")
        candidates = session.cut_lineage(candidates.join(growing, "data_name", "left_semi"))
        scores = session.cut_lineage(tried(added, candidates))
        near_top = scores.join(scores.groupBy("data_name").agg(F.max("score").alias("top")), "data_name").where(
            F.col("score") >= F.col("top") - TIE)
        best = near_top.groupBy("data_name").agg(F.min(F.struct("candidate", "score")).alias("b"))
        chosen = session.cut_lineage(best.join(growing, "data_name").where(F.col("b.score") >= F.col("current") - TIE).select(
            "data_name", F.lit(step).alias("step"), F.col("b.candidate").alias("model_name"), F.col("b.score").alias("score")))
        if chosen.isEmpty():
            break
        added = session.cut_lineage(added.unionByName(chosen))
        growing = chosen.select("data_name", F.col("score").alias("current"))
    return added
