"""Forecasting a user's next funnel step from the steps before it.

The model is a context tree: for each run of latest steps, of any length up to a
limit, the probabilities of the step that follows. Every context starts from the
probabilities of the next shorter one and moves away from them as far as its own
counts carry. Contexts that say no more than the next shorter one are cut.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.operators import sequence
from funnelworks.operators.funnel import ORDER, funnel_rows
from funnelworks.operators.joins import bounded_broadcast

DEPTH = 6  # steps of history that a forecast looks at
PRIOR = 20.0  # moves that the next shorter context counts for
SURPRISE = 0.002  # share of every forecast spread evenly over all steps, so that none is ever ruled out
LEAST_GAIN = 2.0  # log-likelihood that a longer context must add over all its training moves


def moves(stepped: DataFrame, depth: int = DEPTH, chunks: int | None = None) -> DataFrame:
    """Every move of a user from one funnel row to the next: user_id, event_ts, next_step and the steps before it, as ``history``."""
    return sequence.with_history(funnel_rows(stepped), "user_id", ORDER, "funnel_step", depth, chunks) \
        .where(F.size("history") > 0).select("user_id", "event_ts", F.col("funnel_step").alias("next_step"), "history")


@dataclass
class ContextTree:
    """Probabilities of the next step (in the order of ``steps``) after each context, latest step last."""

    steps: list[int]
    chances: dict[tuple[int, ...], np.ndarray]

    def after(self, history: tuple[int, ...]) -> np.ndarray:
        """The probabilities of the longest known context that the history ends with."""
        while history not in self.chances:
            history = history[1:]
        return self.chances[history]

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as rows, to be stored: context and one probability per step."""
        return spark.createDataFrame([(list(c), p.tolist()) for c, p in self.chances.items()], "context array<int>, chances array<double>")


def fit(training: DataFrame, steps: tuple[int, ...] = (1, 2, 3, 4), prior: float = PRIOR, least_gain: float = LEAST_GAIN) -> ContextTree:
    """Learn a context tree from moves. Only the counts per context and step come to the driver: at most ``steps`` to the power of the depth plus one."""
    size = F.size("history")
    contexts = F.transform(F.sequence(F.lit(0), size), lambda n: F.slice("history", size - n + 1, n))
    counts = training.where(F.col("next_step").isin(*steps)).select("next_step", F.explode(contexts).alias("context")) \
        .groupBy("context", "next_step").agg(F.count(F.lit(1)).alias("n")).collect()
    seen: dict[tuple[int, ...], np.ndarray] = {(): np.zeros(len(steps))}
    for r in counts:
        seen.setdefault(tuple(r.context), np.zeros(len(steps)))[steps.index(r.next_step)] += r.n
    chances = {(): (seen[()] + 1) / (seen[()].sum() + len(steps))}
    for context in sorted(seen, key=len)[1:]:
        chances[context] = (seen[context] + prior * chances[context[1:]]) / (seen[context].sum() + prior)
    needed = {()}
    for context in sorted(seen, key=len, reverse=True)[:-1]:
        if context in needed or seen[context] @ np.log(chances[context] / chances[context[1:]]) >= least_gain:
            needed |= {context, context[1:]}
    return ContextTree(list(steps), {c: (1 - SURPRISE) * chances[c] + SURPRISE / len(steps) for c in needed})


def one_step_chain(training: DataFrame, steps: tuple[int, ...] = (1, 2, 3, 4)) -> ContextTree:
    """The forecast from the last step alone, to compare with: each possible move counts once more than it was seen."""
    counts = training.groupBy(F.element_at("history", -1).alias("a"), F.col("next_step").alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
    seen = {(a,): np.ones(len(steps)) for a in steps}
    for r in counts:
        if (r.a,) in seen and r.b in steps:
            seen[(r.a,)][steps.index(r.b)] += r.n
    return ContextTree(list(steps), {(): np.full(len(steps), 1 / len(steps))} | {a: n / n.sum() for a, n in seen.items()})


def forecast(asked: DataFrame, model: ContextTree, name: str = "p") -> DataFrame:
    """Moves with the probability of each step before they happen, as ``<name>1``, ``<name>2`` and so on.

    Histories are few, as their length is limited, so each is looked up once and joined.
    """
    spark = asked.sparkSession
    histories = [tuple(r.history) for r in asked.select("history").distinct().collect()]
    known = spark.createDataFrame([(list(h), *model.after(h).tolist()) for h in histories],
                                  ", ".join(["history array<int>", *[f"{name}{s} double" for s in model.steps]]))
    return asked.join(bounded_broadcast(known), "history")


def mean_log_loss(forecasts: DataFrame, model: ContextTree, name: str = "p") -> float | None:
    """Mean of -ln(probability given to the step that followed)."""
    given = F.element_at(F.array(*[F.col(f"{name}{s}") for s in model.steps]), F.array_position(F.array(*map(F.lit, model.steps)), F.col("next_step")).cast("int"))
    return forecasts.where(F.col("next_step").isin(*model.steps)).agg(F.avg(-F.log(given))).first()[0]
