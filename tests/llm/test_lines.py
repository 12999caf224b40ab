import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    extra_columns_unchanged,
    create_docs_df,
    create_edge_case_df,
    generate_words,
    table,
)
from tillworks.llm.lines import drop_repeated_runs


def brute_force_line_dedup(texts, width, min_words=50):
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(non_blank) + 1), 2):
            line_numbers, run = zip(*non_blank[start:end])
            meets_min_words = (
                len(run) < width and len(" ".join(run).split()) >= min_words
            )
            if run in seen and (len(run) == width or meets_min_words):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduplicated


@pytest.mark.parametrize("width", [1, 3, 6])
def test_winnowing_matches_brute_force(spark, jvm_only, no_broadcasts, width):
    rng = random.Random(width)
    lines = ["a", "b", " b\r", "c", "d", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(150)]
    actual = sorted(drop_repeated_runs(create_docs_df(spark, texts), width).collect())
    assert [row.text for row in actual] == brute_force_line_dedup(texts, width) != texts


@pytest.mark.parametrize("width, words", [(3, 4), (5, 7)])
def test_winnowing_finds_all_short_runs_meeting_word_threshold(spark, width, words):
    rng = random.Random(words)
    lines = [
        "",
        *(" \t".join(generate_words(rng, rng.randint(1, 5))) for _ in range(25)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(200)]
    actual = sorted(
        drop_repeated_runs(create_docs_df(spark, texts), width, words).collect()
    )
    expected = brute_force_line_dedup(texts, width, words)
    assert (
        [row.text for row in actual] == expected != brute_force_line_dedup(texts, width)
    )


def test_removes_duplicate_paragraph_but_keeps_duplicate_sentence(spark):
    paragraph, sentence = (
        " ".join(generate_words(random.Random(n), n)) for n in (50, 49)
    )
    texts = [
        f"{marker}\n{paragraph}\nsigned\n{marker}\n{sentence}"
        for marker in ("first", "second")
    ]
    actual = collect_by_id(
        drop_repeated_runs(create_docs_df(spark, [*texts, paragraph]))
    )
    assert [actual[i].text for i in range(3)] == [
        texts[0],
        f"second\nsecond\n{sentence}",
        "",
    ]


def test_match_extends_in_both_directions_to_cover_full_run(spark):
    passage = [f"line {i}" for i in range(20_000)]
    texts = [
        passage,
        ["own", *passage[5:], "mine", *passage[:2], "end", *passage[7:10]],
    ]
    actual = collect_by_id(
        drop_repeated_runs(create_docs_df(spark, map("\n".join, texts)))
    )
    assert actual[0].removed_runs == []
    assert actual[1].text == "own\nmine\nline 0\nline 1\nend"
    assert list(map(tuple, actual[1].removed_runs)) == [(1, 19_995), (20_000, 20_002)]


def test_edge_case_rows(spark):
    actual = drop_repeated_runs(create_edge_case_df(spark), min_lines=1).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        EDGE_CASE_ROWS
    ) and extra_columns_unchanged(actual)


def test_deduplicates_lines_in_rows_with_null_or_duplicate_ids(spark):
    rows = [(None, "a\nb"), (1, "a\nc"), (1, "a\nc"), (1, "d\nb")]
    actual = drop_repeated_runs(table(spark, rows), min_lines=1).collect()
    assert sorted(row.text for row in actual) == ["a\nb", "c", "c", "d"]


def test_empty_table(spark):
    assert drop_repeated_runs(table(spark, [])).isEmpty()
