"""Collocation extraction: find phrases whose words occur together far more often than apart.

N-grams are counted in weighted automata, and subphrase counts are looked up by composition; see
``phrase_counts``. Scoring and ranking use standard DataFrame operations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import aliased_columns
from resow.llm.documents import text_or_empty
from resow.llm.phrase_counts import PhraseCounts, PartitionSizes, count_phrases
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_row_number
from resow.storage.scratch import staged

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def find_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Find each ``phrase`` of 2 to ``max_words`` words with count >= ``min_count`` per ``lang``.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never cross a line
    break or any of ``.,;:!?``. ``a`` is the phrase count, including overlaps, and ``n`` is the
    language's total word count. Each two-way split has subphrase counts ``l`` and ``r`` and a
    ``score`` of ``floor(1000000 * a * a / (l * r))``, computed exactly. The lowest-scoring split is
    used, with ties going to the first. A phrase is dropped if a longer frequent phrase contains it
    and accounts for at least ``subsumption_percent`` percent of its occurrences.

    Only ``lang`` and ``text`` are read, so other columns may have any name. A null language becomes
    'und' and a null text is treated as empty. Rows are not deduplicated. Each text, however long,
    is sorted in a single task using about 20 times its size in memory. Empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "a collocation has at least two words and occurs at least once"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = docs.select(lang, text_or_empty().alias("text"))
    counts = count_phrases(texts, max_words, min_count, sizes)
    phrases = staged(counts.phrases())
    splits = staged(_score_splits(phrases.filter("size(path) > 2"), counts))
    min_splits = splits.groupBy("path", "a").agg(
        *aliased_columns(cut="min(struct(score, k, l, r))")
    )
    filtered_df = min_splits.join(
        _find_subsumed_phrases(splits, subsumption_percent), "path", "left_anti"
    )
    words_sql = "CAST(slice(path, 2, size(path)) AS ARRAY<STRING>)"
    collocations = filtered_df.select(
        *aliased_columns(
            lang="string(path[0])", phrase=f"array_join({words_sql}, ' ')"
        ),
        "*",
    )
    totals = phrases.filter("size(path) = 1").select(
        *aliased_columns(lang="string(path[0])", n="count")
    )
    return (
        Lookup.of_stored(totals)
        .join_to(collocations, ["lang"])
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def rank_collocations(collocations: DataFrame) -> DataFrame:
    """Add a one-based ``rank`` per language, by descending score and count, then phrase bytes."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    other_cols = collocations.drop("lang").columns
    return with_row_number(staged(collocations), "rank", ["lang"], order_by).select(
        "lang", "rank", *other_cols
    )


def _score_splits(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Split candidates into ``head`` and ``tail`` after each word ``k``; add counts and scores."""
    splits = candidates.selectExpr(
        "path", "count AS a", "explode(sequence(1, size(path) - 2)) AS k"
    ).select(
        "*",
        *aliased_columns(head="slice(path, 1, k + 1)"),
        *aliased_columns(tail="slice(path, 1, 1) || slice(path, k + 2, size(path))"),
    )
    subphrases = splits.selectExpr("explode(array(head, tail)) AS path")
    lookup = Lookup.of_stored(staged(counts.look_up(subphrases)))
    for join_key, count_col in (("head", "l"), ("tail", "r")):
        splits = Lookup(lookup.table.toDF(join_key, count_col), lookup.size).join_to(
            splits, [join_key]
        )
    decimals = {name: f"CAST({name} AS DECIMAL(38, 0))" for name in "alr"}
    score_sql = f"({decimals['a']} * {decimals['a']} * {SCORE_SCALE}) DIV ({decimals['l']} * {decimals['r']})"
    return splits.withColumn("score", F.expr(score_sql))


def _find_subsumed_phrases(splits: DataFrame, min_percent: int) -> DataFrame:
    """Return paths with at least ``min_percent`` percent of occurrences in one longer candidate.

    Checking heads and tails is sufficient: any longer phrase containing a phrase also contains a
    one-word extension of it, which occurs at least as often as that longer phrase.
    """
    subphrases = splits.selectExpr("a", "stack(2, head, l, tail, r) AS (path, count)")
    return subphrases.filter(
        f"size(path) > 2 AND 100 * a >= {min_percent} * count"
    ).select("path")
