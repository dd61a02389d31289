"""Tests for SimHash clustering and BK-tree search against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from dockwise.llm import simhash
from dockwise.llm.bk_tree import BKTree
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def texts():
    """Return unique texts, a chain of small edits, near and exact duplicates, and edge cases."""
    rng = Random(1)
    unique = [generate_text(rng, 400, "ru") for _ in range(100)]
    edit_chain = [unique[0]]
    for _ in range(60):
        edit_chain.append(f"{edit_chain[-1]} {generate_text(rng, 2)}")
    near_duplicates = [f"{unique[1]} {generate_text(rng, 6)}" for _ in range(200)]
    short = ["One", "oNE\x0b", "one two", "É", "é", "a\xa0b", "a\x1cb", "a b c d"]
    all_texts = (
        unique
        + edit_chain
        + near_duplicates
        + [unique[2]] * 200
        + short
        + EDGE_CASE_TEXTS
    )
    return rng.sample(all_texts, len(all_texts))


@pytest.fixture(scope="module")
def fingerprints(texts):
    return np.array(list(map(plain_fingerprint, texts)), np.uint64)


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast_bytes"),
    [(3, 65_536, 1 << 20), (3, 40, 1), (0, 40, 1 << 20)],
)
def test_components_match_brute_force(
    spark, monkeypatch, texts, fingerprints, radius, shard_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(simhash, "_GROUP_SIZE", 32)
    docs_df = with_conflicting_columns(documents(spark, texts), "fingerprint")
    actual = values(simhash.find_near_duplicates(docs_df, 3, radius, shard_size))
    components = find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert actual == list(
        zip(range(len(texts)), fingerprints.view(np.int64).tolist(), components)
    )
    assert radius == 0 or len(set(components)) < len(set(fingerprints)) - 30


def test_large_corpus_masks_yield_same_components(
    spark, monkeypatch, texts, fingerprints
):
    masks = simhash.group_masks(10**12, 3)
    monkeypatch.setattr(simhash, "group_masks", lambda *_: masks)
    monkeypatch.setattr(simhash, "_GROUP_SIZE", 32)
    actual = values(
        simhash.find_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    assert actual == list(enumerate(find_connected_components(adjacency)))


@pytest.mark.parametrize(
    ("size", "count"), [(0, 4), (10**8, 4), (10**10, 10), (10**12, 20)]
)
def test_masks_bound_group_size_and_tolerate_any_three_bit_difference(size, count):
    masks = simhash.group_masks(size, 3)
    assert len(masks) == count and size >> min(map(int.bit_count, masks)) < 4096
    differences = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(any(not mask & bits for mask in masks) for bits in differences)


@pytest.mark.parametrize("radius", [0, 3, 20, 63])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(2)
    hashes = rng.integers(2**64, size=400, dtype=np.uint64)
    stored = np.concatenate(
        [hashes, ~hashes, hashes[0] ^ hashes % np.uint64(512), hashes[:9]]
    )
    tree = BKTree.of(stored)
    queries = stored[::3] ^ np.uint64(5)
    actual = [pair for batch in tree.within(queries, radius) for pair in zip(*batch)]
    is_match = np.bitwise_count(queries[:, None] ^ tree.fingerprints) <= radius
    assert sorted(actual) == list(zip(*is_match.nonzero())) and set(
        tree.fingerprints
    ) == set(stored)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c, text_d = (
        generate_text(Random(seed), 400) for seed in range(4)
    )
    edits = (f"{text_a} {n}" for n in range(99))
    fingerprint_a = plain_fingerprint(text_a)
    edited_a = next(
        e for e in edits if 0 < (plain_fingerprint(e) ^ fingerprint_a).bit_count() <= 3
    )
    ids = [5, 5, 5, 5, 6, None, None, None, 8, 7]
    texts = [
        text_a,
        text_a,
        edited_a,
        text_b,
        text_b,
        text_b,
        text_c,
        text_c,
        text_d,
        text_d,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "component_id"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, text_c), *sorted([(5, text_a), (5, text_b)]), (7, text_d)]
    assert values(deduped_df, "doc_id", "left(text, 99)") == [
        (n, text[:99]) for n, text in expected
    ]


def test_empty_table(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
