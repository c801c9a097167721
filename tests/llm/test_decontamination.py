import random
from operator import itemgetter

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from netweir.llm.decontamination import (
    BLOCK_BYTES,
    find_best_match_end,
    drop_contaminated,
    find_leaks,
)
from netweir.llm.queries import benchmark_leaks
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_corpus_table,
    get_executed_plan,
)

# Synthetic benchmark questions.
QUESTION = "Which river runs through the old town of Straße, and where does it end?"
UNSPACED_QUESTION = "这条河流经哪座古城"


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def reference_edit_distances(pattern, text, free_start=True):
    """Return the last row of the edit distance matrix, where entry i covers spans ending at position i (exclusive)."""
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (symbol != pattern_symbol),
                    prev_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(max_examples=300, deadline=None)
@for_all(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    row = reference_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (min(row), row.index(min(row)) - 1)


@pytest.mark.parametrize(
    "tenths, block_bytes",
    [(0, BLOCK_BYTES), (2, BLOCK_BYTES), (2, 700), (4, BLOCK_BYTES)],
)
def test_leaks_match_brute_force_search(spark, tenths, block_bytes):
    rng = random.Random(tenths)
    patterns = [rng.choices("abcde", k=rng.randint(5, 30)) for _ in range(12)]

    def apply_random_edits(words):
        words = list(words)
        for _ in range(rng.randint(0, 7)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcx", k=rng.randint(0, 1)
            )
        return words

    def generate_noise():
        return rng.choices("abcdex", k=rng.choice([0, 3, 25]))

    texts = [
        generate_noise()
        + apply_random_edits(rng.choice(patterns))
        + generate_noise()
        + apply_random_edits(rng.choice(patterns))
        for _ in range(80)
    ]
    benchmark_df = items(spark, list(enumerate(map(" ".join, patterns))))
    leaks_df = find_leaks(
        documents(spark, list(map(" ".join, texts))),
        benchmark_df,
        tenths / 10,
        block_bytes=block_bytes,
    )
    leaks_per_doc = collect_by_doc_id(leaks_df, "leaks")
    assert any(leaks_per_doc)
    for text, leaks in zip(texts, leaks_per_doc, strict=True):
        distance_rows = [
            (item_id, len(pattern), reference_edit_distances(pattern, text))
            for item_id, pattern in enumerate(patterns)
        ]
        best_matches = [
            (item_id, min(row), n_words, row.index(min(row)) - 1)
            for item_id, n_words, row in distance_rows
        ]
        expected = [
            match for match in best_matches if match[1] <= match[2] * tenths // 10
        ]
        assert (
            list(
                map(itemgetter("item_id", "distance", "item_words", "last_word"), leaks)
            )
            == expected
        )
        for leak in leaks:
            span = text[leak["first_word"] : leak["last_word"] + 1]
            assert (
                reference_edit_distances(
                    patterns[leak["item_id"]], span, free_start=False
                )[-1]
                == leak["distance"]
            )


def test_ignores_case_whitespace_and_punctuation_without_false_positives(spark):
    contaminated_texts = [
        QUESTION.upper(),
        QUESTION.replace(" ", "%%%\n "),
        f"{LONG_TEXT} {QUESTION}",
        f"请问{UNSPACED_QUESTION}呢",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, QUESTION[:37], QUESTION[37:]]
    benchmark_df = items(
        spark,
        [(1, QUESTION), (2, UNSPACED_QUESTION), (3, None), (4, ""), (5, "same text")],
    )
    leaks_df = find_leaks(
        documents(spark, contaminated_texts + clean_texts).coalesce(1), benchmark_df
    )
    assert list(map(len, collect_by_doc_id(leaks_df, "leaks"))) == [1] * len(
        contaminated_texts
    ) + [0] * len(clean_texts)
    assert "Exchange" not in get_executed_plan(leaks_df)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 1])
def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark, block_bytes):
    docs_df = documents(
        spark,
        [QUESTION, QUESTION, "clean", "clean"],
        [None, 1, 1, 1],
        leaks=[5] * 4,
        document=[6] * 4,
    )
    benchmark_df = items(spark, [(8, QUESTION), (8, QUESTION), (None, QUESTION)])
    rows = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    actual = sorted((row.text, [leak.item_id for leak in row.leaks]) for row in rows)
    assert actual == [(QUESTION, [None, 8])] * 2 + [("clean", [])] * 2
    clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    assert [tuple(row) for row in clean_df.collect()] == [(1, "clean", 5, 6)] * 2


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_short_items_are_flagged_unless_common_in_corpus(spark, block_bytes):
    # Synthetic benchmark items and quotations.
    benchmark_df = items(
        spark,
        [
            (1, "Quorvith"),
            (2, "seven amber owls sing"),
            (3, "of the"),
            (4, "Of the!"),
            (5, "?"),
        ],
    )
    texts = [
        "king of the QUORVITH",
        "quorvith " * 9,
        "Seven amber owls, sing!",
        "seven grey owls sing",
    ]
    docs_df = documents(
        spark, [*texts, "end of the day", "top of the hill", *["clean"] * 194]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, 0.4, block_bytes=block_bytes)
    actual = [
        [tuple(leak.values()) for leak in leaks]
        for leaks in collect_by_doc_id(leaks_df, "leaks")
    ]
    assert (
        actual == [[(1, 0, 1, 3, 3)], [(1, 0, 1, 0, 0)], [(2, 0, 4, 0, 3)]] + [[]] * 197
    )


def test_common_item_filter_exempts_single_matches_and_is_disabled_at_chance_share_one(
    spark,
):
    docs_df = documents(
        spark, ["amber owls", "end of the day", "top of the hill", "clean"]
    )
    benchmark_df = items(spark, [(None, "amber owls"), (None, "of the")])
    assert collect_by_doc_id(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        1,
        2,
        3,
    ]
    assert collect_by_doc_id(
        drop_contaminated(docs_df, benchmark_df, chance_share=1), "doc_id"
    ) == [3]
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_handles_empty_tables(spark):
    assert collect_by_doc_id(
        find_leaks(documents(spark, [QUESTION]), items(spark, [])), "leaks"
    ) == [[]]
    assert (
        find_leaks(documents(spark, []), items(spark, [(1, QUESTION)])).collect() == []
    )


def test_benchmark_leaks(spark, corpus_dir):
    questions = [
        item["text"].casefold() for item in read_corpus_table(corpus_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"].casefold()
        for doc in read_corpus_table(corpus_dir, "documents")
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(question in text for question in questions)
    }
    rows = benchmark_leaks(spark, corpus_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    for doc_id in flagged_ids:
        assert any(
            question[:30] in texts[doc_id] or question[-30:] in texts[doc_id]
            for question in questions
        )
