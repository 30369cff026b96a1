"""Mix sources into a single training stream using weights that vary over the training run.

1. Integrate each source's weight over the run. Allocate the word budget in proportion to the
   integrals, capping each source at a maximum number of epochs.
2. Sample each source's documents up to its target, with a new seeded shuffle for each epoch.
3. Assign each document a position in the run. A source's cumulative word demand grows with the
   integral of its weight, and inverting it at the document's midpoint gives that position.
4. Range-sort by position to interleave the sources.

Only keys and sizes are shuffled until the text is requested, and sources are never collected.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql, double_array_sql, aliased_columns
from resow.llm.documents import DOC_KEY, Documents, text_or_empty
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number, with_running_totals
from resow.storage.scratch import staged

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Non-null join key for a source. Sorts by code point, with the null source last.
ORIGIN_SQL = "coalesce('+' || source, '~')"
ENTRY_KEY = ["origin", *DOC_KEY]


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules over training progress, which runs from 0 to 1."""

    # Schedule knots, strictly increasing from 0 to 1. Weights are linearly interpolated in between.
    moments: Sequence[float]
    # Adds ``weights`` (one per knot) to a DataFrame with ``source`` and ``source_size`` columns.
    weigh: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        is_increasing = all(start < end for start, end in pairwise(self.moments))
        if not is_increasing or (*self.moments[:1], *self.moments[-1:]) != (0, 1):
            raise ValueError(f"moments must rise from 0 to 1, unlike {self.moments}")

    @classmethod
    def listed(cls, moments: Sequence[float], schedules: DataFrame) -> "Curriculum":
        """Build a curriculum from a DataFrame with one (``source``, ``weights``) row per source."""
        keyed_schedules = schedules.select(
            *aliased_columns(origin=ORIGIN_SQL), "weights"
        )
        return cls(
            moments, lambda sources: sources.join(keyed_schedules, "origin", "left")
        )

    @classmethod
    def in_turn(
        cls, moments: Sequence[float], schedules: Sequence[Sequence[float]]
    ) -> "Curriculum":
        """Assign schedules round-robin to the sources, ordered by code point with null last."""
        schedules_sql = array_sql(
            double_array_sql(map(repr, weights)) for weights in schedules
        )

        def assign_weights(sources: DataFrame) -> DataFrame:
            weights = F.expr(f"{schedules_sql}[int((turn - 1) % {len(schedules)})]")
            return with_row_number(sources, "turn", [], ["origin"]).withColumn(
                "weights", weights
            )

        return cls(moments, assign_weights)

    def integrated(self, sources: DataFrame) -> DataFrame:
        """Add ``weights``, their cumulative ``integrals`` at each knot and the total ``weight``."""
        knots = range(len(self.moments))
        weights = double_array_sql(
            f"greatest(nanvl(get(weights, {k}), 0), 0)" for k in knots
        )
        areas = [
            f"(weights[{k}] + weights[{k + 1}]) * {(end - start) / 2!r}D"
            for k, (start, end) in enumerate(pairwise(self.moments))
        ]
        integrals = array_sql(" + ".join(["0D", *areas[:k]]) for k in knots)
        return (
            self.weigh(sources)
            .select(*sources.columns, *aliased_columns(weights=weights))
            .select(
                "*", *aliased_columns(integrals=integrals, weight=" + ".join(areas))
            )
        )

    def with_due_moment(self, df: DataFrame, fraction_sql: str) -> DataFrame:
        """Add ``position``: the progress at which a source's demand reaches the given fraction.

        Cumulative demand is quadratic between knots. The root is computed in a form that stays
        numerically stable when the weight is nearly constant.
        """
        knots_sql = double_array_sql(map(repr, self.moments))
        last_segment = len(self.moments) - 2
        temp_columns = {
            "demand": f"({fraction_sql}) * weight",
            "knot": f"least(size(filter(integrals, area -> area < demand)) - 1, {last_segment})",
            "rest": "demand - integrals[knot]",
            "span": f"{knots_sql}[knot + 1] - {knots_sql}[knot]",
            "slope": "(weights[knot + 1] - weights[knot]) / span",
            "reached": "sqrt(greatest(pow(weights[knot], 2) + 2 * slope * rest, 0))",
        }
        for name, sql in temp_columns.items():
            df = df.withColumn(name, F.expr(sql))
        position_sql = (
            f"{knots_sql}[knot] + least(2 * rest / (weights[knot] + reached), span)"
        )
        return df.withColumn("position", F.expr(position_sql)).drop(*temp_columns)


@dataclass(frozen=True)
class MixPlan:
    """Sampling and ordering plan for a training stream."""

    corpus: Documents
    # The doc_id and word count of each input row.
    sizes: DataFrame
    # Each source's size, weights and target.
    sources: Lookup
    # One row per sampled occurrence of a document, in training order.
    order: DataFrame

    def per_document(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``.

        ``steps`` lists its indices in the stream, and ``positions`` the training progress at each.
        """
        usage = self.order.groupBy(*ENTRY_KEY).agg(
            *aliased_columns(
                taken="sum(taken)",
                uses="sort_array(collect_list(struct(step, position)))",
            )
        )
        joined = self.sources.join_to(self.sizes, ["origin"]).join(
            usage, ENTRY_KEY, "left"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            *aliased_columns(
                taken="coalesce(taken, 0)", steps="coalesce(uses.step, array())"
            ),
            *aliased_columns(positions="coalesce(uses.position, array())"),
        )

    def stream(self) -> DataFrame:
        """Return the documents in training order, with one row per sampled occurrence.

        ``step`` is the 0-based row index, ``words_before`` the word count of all preceding rows, and
        ``epoch`` the pass over the source. A source's last document is truncated to ``taken`` words.
        """
        joined = (
            _with_origin(self.corpus)
            .dropDuplicates(ENTRY_KEY)
            .join(self.order, ENTRY_KEY)
        )
        truncated = F.array_join(
            F.slice(F.split("text", WORD_END_PATTERN), 1, F.col("taken")), ""
        )
        text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
            F.col("text")
        )
        plan_columns = ("step", "position", "words_before", "epoch", "taken")
        outputs = {name: F.col(name) for name in plan_columns}
        return self.corpus.result(joined, text=text, **outputs).orderBy("step")


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``budget`` times the word count of ``docs``. Requires a ``source`` column.

    The budget is allocated by integrated weight. Each target is capped at ``max_epochs`` times the
    source's size and the excess is redistributed, so the stream falls short only if all sources are
    exhausted. Each source meets its target to the nearest word. The result is deterministic for
    the same rows and seed, regardless of partitioning.

    A null source is treated as a regular source. Missing, negative and NaN weights count as 0.
    Null and blank texts have size 0 and are never sampled. Each text is counted in a single task,
    however long it is. Rows with the same id, text and source count as one document, and each of
    them reports that document's result. Ties in position are broken by source. Empty input
    produces an empty stream.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    corpus = Documents.of(docs)
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = staged(_with_origin(corpus).select("doc_id", *ENTRY_KEY, size))
    entries = sizes.drop("doc_id").distinct()
    sources = Lookup.of_stored(_with_targets(entries, curriculum, budget, max_epochs))

    sampled = _sample_documents(
        sources.join_to(entries.filter("size > 0"), ["origin"]), max_epochs, seed
    )
    scheduled = curriculum.with_due_moment(sampled, "(delivered + taken / 2) / quota")
    increments = {"steps": F.lit(1), "words": F.col("taken")}
    projected = scheduled.select(
        *ENTRY_KEY, "size", "epoch", "delivered", "taken", "position"
    )
    order = with_running_totals(
        projected, [], ["position", "origin", "delivered"], increments
    ).select(
        *projected.drop("delivered").columns,
        *aliased_columns(step="steps - 1", words_before="words - taken"),
    )
    return MixPlan(corpus, sizes, sources, staged(order))


def _with_origin(corpus: Documents) -> DataFrame:
    source = corpus.column("source").cast("string")
    return corpus.rows.withColumn("source", source).withColumn(
        "origin", F.expr(ORIGIN_SQL)
    )


def _with_targets(
    entries: DataFrame, curriculum: Curriculum, budget: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with its ``target`` and ``quota`` (the target in whole words)."""
    totals = entries.groupBy("origin").agg(*aliased_columns(source_size="sum(size)"))
    source_sql = "IF(origin LIKE '+%', substring(origin, 2), NULL)"
    max_words_sql = f"{max_epochs!r}D * source_size"
    totals = staged(
        totals.select("*", *aliased_columns(source=source_sql, most=max_words_sql))
    )
    sources = staged(curriculum.integrated(totals))
    rate = _words_per_weight(sources, budget)
    target = F.when(
        F.col("weight") > 0, F.least("most", F.col("weight") * rate)
    ).otherwise(0.0)
    quota = F.least(F.floor(target + 0.5), F.floor("most"))
    return sources.withColumns({"target": target, "quota": quota})


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit weight at which uncapped sources fill the remaining budget.

    Each iteration redistributes the excess of capped sources, until no more sources hit their cap.
    """
    rate, prev_num_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * rate >= F.col("most"))
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if num_capped <= prev_num_capped:
            return rate
        rate = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sample_documents(entries: DataFrame, max_epochs: float, seed: int) -> DataFrame:
    """Return one row per sample with its words ``taken`` and source word offset, ``delivered``."""
    epochs = entries.selectExpr(
        "*", f"explode(sequence(0, {math.ceil(max_epochs) - 1})) AS epoch"
    )
    candidates = epochs.filter("epoch * source_size < quota").select(
        *ENTRY_KEY,
        *("size", "epoch", "quota", "weights", "integrals", "weight"),
        F.xxhash64(F.lit(seed), "epoch", *DOC_KEY).alias("lot"),
    )
    return (
        with_running_totals(
            candidates,
            ["origin"],
            ["epoch", "lot", *DOC_KEY],
            {"so_far": F.col("size")},
        )
        .withColumn("delivered", F.expr("so_far - size"))
        .withColumn("taken", F.expr("least(size, quota - delivered)"))
        .filter("taken > 0")
    )
