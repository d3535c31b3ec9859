"""Tests spelling groups against a brute-force single-edit search. The misspelt words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from textvane.errors import SettingsError
from textvane.execution import Scratch, create_small_df
from textvane.llm import spelling
from textvane.llm.automata import build_minimal_acceptor, find_one_edit_pairs
from textvane.llm.spelling import group_spellings, extract_letter_runs, find_near_pairs


def find_similar_words(words):
    letters = {""} | set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        for candidate in {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in letters
        } - {word}:
            if candidate in neighbours:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def reference_groups(counts):
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbours = find_similar_words(counts)
    corrections = {}
    rows = []
    for word, n in counts.items():
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None
    for word in sorted(counts):
        root = word
        while corrections[root]:
            root = corrections[root]
        rows.append(
            (
                word,
                corrections[word],
                root,
                counts[word],
                len(neighbours[word]),
                counts.get(corrections[word]),
            )
        )
    return rows


def reference_pairs(words):
    neighbours = find_similar_words(words)
    return sorted(
        (a, b) for a in words for b in neighbours[a] if (len(a), a) < (len(b), b)
    )


@given(
    st.lists(
        st.sets(st.text("ab\U0001f600", max_size=5), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_acceptor_is_minimal_and_composition_finds_each_one_edit_pair_once(partitions):
    partitions = [sorted(partition) for partition in partitions]
    is_start = np.array(
        [i == 0 for partition in partitions for i in range(len(partition))]
    )
    acceptor = build_minimal_acceptor(
        [word for partition in partitions for word in partition], is_start
    )
    prefixes = {
        (i, word[:end])
        for i, partition in enumerate(partitions)
        for word in partition
        for end in range(6)
    }
    suffix_sets = {
        frozenset(w[len(prefix) :] for w in partitions[i] if w.startswith(prefix))
        for i, prefix in prefixes
    }
    assert len(acceptor.is_final) == len(suffix_sets)

    actual = [
        (n, partitions[n][a], partitions[n][b], is_append)
        for batch in find_one_edit_pairs(acceptor)
        for n, a, b, is_append in zip(*batch)
    ]
    assert sorted(actual) == [
        (n, a, b, b.startswith(a))
        for n, partition in enumerate(partitions)
        for a, b in reference_pairs(partition)
    ]


def test_words_with_long_shared_affixes_get_bounded_partitions_without_losing_pairs(
    spark, many_partitions, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    stems = [
        "".join(letters)
        for length in range(5)
        for letters in product("abé", repeat=length)
    ]
    words = {
        template.format(stem)
        for stem in stems
        for template in ("{}", "aaaaaaaa{}", "{}bbbbbbbb", "abab{}baba")
    }
    words_df = create_small_df(
        spark, ((word, 1) for word in words), "word string, n long"
    )
    with Scratch(spark, "test") as scratch:
        assert collect_sorted_rows(
            find_near_pairs(words_df, scratch, 12).select("word", "other")
        ) == reference_pairs(words)
        assert (
            spelling._parts(words_df, scratch, 12)
            .groupBy("part")
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 12
        )


def test_dense_vocabulary_corrections_and_roots_match_reference(spark):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(5, 7))): rng.choice([4, 5, 5, 25, 125])
        for _ in range(900)
    }
    counts |= {
        "wordsa": 5,
        "wordsab": 25,
        "wordsabc": 125,
        "wordsabcd": 625,
        "lonely": 9,
        "lonelx": 44,
    }
    docs = create_documents_df(spark, [f"{word}, " * n for word, n in counts.items()])
    result = collect_sorted_rows(
        group_spellings(extract_letter_runs(docs), max_part_words=200)
    )
    assert result == reference_groups(counts)
    assert {
        ("wordsa", "wordsab", "wordsabcd", 5, 1, 25),
        ("lonely", None, "lonely", 9, 1, None),
    } <= set(result)


def test_edge_case_rows_match_reference(spark):
    affix = "x" * 150
    texts = [
        None,
        "",
        "12 ...",
        "ÉCOLES9écolesĀ" * 5,
        *[f"{affix}y{affix} "] * 25,
        f"{affix}{affix} " * 5,
    ]
    texts.append(("z" * 50_000 + " ") * 5)
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None if n % 2 else 1, text) for n, text in enumerate(texts)]
        )
    )
    counts = Counter({"Écoles": 5, "écoles": 5, f"{affix}y{affix}": 25, affix * 2: 5})
    unmatched_row = ("z" * 50_000, None, "z" * 50_000, 5, 0, None)
    runs = with_conflicting_columns(
        extract_letter_runs(docs.withColumn("word", lit("mine")))
    )
    assert collect_sorted_rows(group_spellings(runs)) == sorted(
        [*reference_groups(counts), unmatched_row]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = extract_letter_runs(create_documents_df(spark, []))
    assert group_spellings(empty_df).count() == 0
    with pytest.raises(SettingsError, match="circle"):
        group_spellings(empty_df, min_ratio=1)
