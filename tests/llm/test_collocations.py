"""Test that phrase counts and collocations match a Python reference regardless of partitioning."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from resow.llm import collocations, phrase_counts
from resow.llm.automata import Automaton
from resow.llm.phrase_counts import PhraseCounts, PartitionSizes, count_phrases
from resow.llm.queries import read_table, top_collocations
from resow.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, sorted_rows
from tests.test_recovery import simulate_executor_loss

SCHEMA = "lang string, text string"
FRAGMENTS = [
    *"a b c A Ä ä d\x00 d \U0001f33d ～".split(),
    "New York",
    "in New York City",
    "ha ha ha",
]


def counted(rows, max_words: int = 3) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = ("und" if lang is None else lang).encode()
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for length in range(min(max_words, len(words) - start) + 1):
                    counts[(lang, *words[start : start + length])] += 1
    return counts


def expected_collocations(
    counts: Counter, min_count: int, top: int | None = None
) -> list[tuple]:
    candidates = {
        path: n for path, n in counts.items() if len(path) > 2 and n >= min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * parent_count >= 50 * counts[subphrase := (lang, *words[start:end])]
    }
    rows_by_lang = {}
    for lang, *words in candidates.keys() - subsumed:
        count = counts[(lang, *words)]
        splits = []
        for k in range(1, len(words)):
            n_left = counts[(lang, *words[:k])]
            n_right = counts[(lang, *words[k:])]
            splits.append(
                (10**6 * count * count // (n_left * n_right), k, n_left, n_right)
            )
        score, _, n_left, n_right = min(splits)
        row = (b" ".join(words), count, n_left, n_right, counts[(lang,)], score)
        rows_by_lang.setdefault(lang.decode(), []).append(row)
    return [
        (lang, rank, phrase.decode(), *stats)
        for lang, rows in rows_by_lang.items()
        for rank, (phrase, *stats) in enumerate(
            sorted(rows, key=lambda row: (-row[5], -row[1], row[0]))[:top], start=1
        )
    ]


def corpus(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_text() -> str:
        seps = rng.choices(
            [" ", "\t ", ", ", "\n", "?!"], [20, 2, 1, 1, 1], k=rng.randint(0, 40)
        )
        return "".join(rng.choice(FRAGMENTS) + sep for sep in seps).rstrip()

    texts = [*(generate_text() for _ in range(size)), *EDGE_CASE_TEXTS]
    rows = [(rng.choice(["en", "en", "und", None, "", "a"]), text) for text in texts]
    return [*rows, rows[0], rows[0]]


def build_automaton(rows) -> Automaton:
    langs, texts = (pa.array(column, pa.binary()) for column in zip(*rows))
    return Automaton.minimal(*phrase_counts._build_prefix_tree(langs, texts, 3))


def get_sequence_counts(automaton: Automaton) -> dict:
    return {
        tuple(path): count
        for paths, counts in automaton.sequences()
        for path, count in zip(paths.to_pylist(), counts.tolist())
    }


def test_minimal_automaton_shares_common_suffixes():
    automaton = build_automaton([("en", "a x y. b x y. c x z")])
    assert [len(layer.degree) for layer in automaton.layers] == [1, 1, 4, 3]
    assert len(automaton.tree()[3].label) == 3 and len(automaton.layers[3].label) == 2


@pytest.mark.parametrize("seed", range(20))
def test_range_partitioning_union_and_compose_preserve_counts(seed):
    rng = random.Random(seed)
    rows = [(lang or "xx", text or "") for lang, text in corpus(seed, 12)]
    counts = counted(rows)
    unseen_paths = [(b"en", b"bb"), (b"en", b"a", b"zz", b"a"), (b"zz",), (b"", b"a")]
    bounds = list(
        enumerate([(), *sorted(rng.choices([*counts, *unseen_paths * 20], k=9))])
    )
    by_range = {}
    for shard in (rows[:5], rows[5:]):
        automaton = build_automaton(shard)
        for row in phrase_counts._build_shuffle_blocks(
            automaton.symbols, automaton.tree(), bounds, 0
        ).to_pylist():
            by_range.setdefault(row["range"], []).append(
                Automaton.from_bytes(row["automaton"])
            )

    def get_range_id(path: tuple) -> int:
        return max(range_id for range_id, lower_bound in bounds if lower_bound <= path)

    assert by_range.keys() == set(map(get_range_id, counts))
    lookup_paths = [*counts, *unseen_paths, (), (b"en", b"a", b"a", b"a", b"a")]
    for range_id, automata in by_range.items():
        merged = Automaton.union(automata, min_count=2)
        expected = {
            path: n
            for path, n in counts.items()
            if n >= 2 and get_range_id(path) == range_id
        }
        assert get_sequence_counts(merged) == expected
        actual = merged.compose(pa.array(lookup_paths, pa.list_(pa.binary())))
        assert actual.tolist() == [expected.get(path, 0) for path in lookup_paths]


def test_counts_do_not_depend_on_shards_ranges_or_rounds(spark):
    rows = [(lang or "xx", text or "") for lang, text in corpus(1, 150)]
    counts = count_phrases(
        create_local_df(spark, rows, SCHEMA), 4, 1, PartitionSizes(900, 1500, fan_out=3)
    )
    assert counts.automata.count() > 9
    simulate_executor_loss(spark)
    assert {tuple(path): n for path, n in counts.phrases().collect()} == counted(
        rows, 4
    )
    lookup_paths = [[b"en", b"new", b"york"], [b"en", b"york", b"new", b"x"], [b"zz"]]
    lookup_paths += [row.path for row in counts.bounds.collect()]
    result_df = counts.look_up(
        create_local_df(spark, [(path,) for path in lookup_paths], "path array<binary>")
    )
    expected = counted(rows, 4)
    assert {tuple(path): n for path, n in result_df.collect()} == {
        tuple(path): expected[tuple(path)] for path in lookup_paths
    }


def test_collocations_match_reference_on_edge_case_rows(spark, without_broadcasts):
    rows = [*corpus(2, 300), ("long", "ha ha so. " * 300_000)]
    conflicting_cols = (
        F.lit("x").alias(name) for name in ("path", "count", "salt", "a", "n")
    )
    docs = create_local_df(spark, rows, SCHEMA).select("*", *conflicting_cols)
    result_df = collocations.find_collocations(
        docs, 4, min_count=3, sizes=PartitionSizes(4000, 400_000)
    )
    assert sorted_rows(collocations.rank_collocations(result_df)) == sorted_rows(
        expected_collocations(counted(rows, 4), 3)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    base = build_automaton([("en", "a b. a b. a. b. b")])
    factor = 10**14 + 7
    tree = [level._replace(weight=level.weight * factor + 1) for level in base.tree()]
    scaled = Automaton.minimal(base.symbols, tree)
    counts = PhraseCounts(
        create_local_df(spark, [], "range long, path array<binary>"),
        create_local_df(
            spark, [(0, scaled.to_bytes())], "range long, automaton binary"
        ),
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    result_df = collocations.find_collocations(create_local_df(spark, [], SCHEMA))
    assert sorted_rows(
        collocations.rank_collocations(result_df)
    ) == expected_collocations(Counter(get_sequence_counts(scaled)), 10)


def test_top_collocations_on_sample_documents(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("lang", "text").collect()
    expected = expected_collocations(counted(rows), 10, top=40)
    assert expected and sorted_rows(
        top_collocations(spark, small_dir, top=40)
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    result_df = collocations.rank_collocations(
        collocations.find_collocations(create_local_df(spark, rows, SCHEMA))
    )
    assert (
        result_df.columns == "lang rank phrase a l r n score".split()
        and result_df.collect() == []
    )
