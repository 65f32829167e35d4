import random
from itertools import combinations

import pytest

from rollcall.llm import jaccard_join
from rollcall.llm.jaccard_join import JaccardJoin
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text


def reference_shingle_sets(
    texts: dict[int, str | None], width: int
) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }


def reference_similar_pairs(
    sets: dict[int, frozenset], percent: int
) -> list[tuple[int, int, float]]:
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    counts = [
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    ]
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in counts
        if overlap and 100 * overlap >= percent * union
    ]


def reference_components(
    texts: dict[int, str | None], width: int, percent: int
) -> list[tuple[int, int, int]]:
    sets = reference_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id, _ in reference_similar_pairs(sets, percent):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def make_near_duplicate_corpus(seed: int) -> dict[int, str | None]:
    """Generate duplicates, near-duplicate stars and chains straddling the threshold, and texts sharing a passage."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(40)),
    ]
    for _ in range(8):
        original = chain_tail = random_text(rng, rng.randint(8, 150))
        texts += [original.upper(), original.replace(" ", "\n ")][: rng.randint(0, 2)]
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(25)
        ]
        texts += [
            chain_tail := apply_random_edits(rng, chain_tail, 1) for _ in range(12)
        ]
    rng.shuffle(texts)
    return {7 * i - 100: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50), (3, 100)])
def test_components_and_links_match_brute_force(spark, width, percent):
    texts = make_near_duplicate_corpus(seed=width)
    join = JaccardJoin(documents(spark, texts), width, percent)
    assert_same_rows(join.components(), reference_components(texts, width, percent))

    min_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(
            reference_shingle_sets(texts, width).items(), reverse=True
        )
    }
    assert_same_rows(
        join.links(),
        reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_ids.items()}, percent
        ),
    )


def test_additional_anchors_and_shuffle_joins_preserve_components(crowded, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_BLOCK", 3)
    texts = make_near_duplicate_corpus(seed=9)
    assert_same_rows(
        JaccardJoin(documents(crowded, texts), 2, 88).components(),
        reference_components(texts, 2, 88),
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_range_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    texts = {
        1: make_range_text(0, 20),
        2: make_range_text(0, 17),
        3: make_range_text(100, 200),
        4: make_range_text(100, 184),
    }
    result_df = JaccardJoin(documents(spark, texts), 1, 85).components()
    assert_same_rows(result_df, [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)])


def test_candidate_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rng = random.Random(1)
    original = random_text(rng, 150)
    texts = {
        doc_id: apply_random_edits(rng, original, rng.randint(2, 8))
        for doc_id in range(1200)
    }
    expected = reference_components(texts, 4, 85)
    assert_same_rows(JaccardJoin(documents(spark, texts), 4, 85).components(), expected)
    assert len({component for _, _, component in expected}) < 0.7 * len(texts) and sum(
        pair_counts
    ) < 3 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, {})).components().isEmpty()
