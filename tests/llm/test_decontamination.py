"""Benchmark items in documents, against brute force. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from viewloom.llm import decontamination as dc


def _words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randint(0, 400)) for _ in range(n)]


def _index(items):
    return dc.ItemIndex(pa.table({"item_id": pa.array(range(len(items)), pa.int64()), "text": items}))


def _shingles(text):
    return dc.shingles(*dc.text_bytes(pa.array([text])))[0]


def _alike(a, b):
    a, b = Counter(a), Counter(b)
    return (a & b).total() / max((a | b).total(), 1)


def test_all_similar_windows_are_found_and_nothing_else():
    rng = random.Random(11)
    items = [_words(rng, rng.choice([3, 9, 30, 31, 60])) for _ in range(40)]
    items.append(["same", "word"] * 20)
    index, found_any = _index([" ".join(i) for i in items]), 0
    for _ in range(150):
        words = _words(rng, rng.randint(0, 40))
        for item in rng.sample(items, 3):
            copy = list(item)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            words += copy + _words(rng, rng.choice([0, 0, 12]))
        h = _shingles(" ".join(words))
        full = h[:len(h) - 4]
        got = list(dc.leaks_in_text(index, h))
        for i, shingles in enumerate(index.shingles):
            size = len(shingles)
            alike = {a: _alike(full[a:a + size].tolist(), shingles.tolist()) for a in range(len(full) - size + 1)}
            places = {at: x for item, at, _, x in got if item == i}
            assert all(abs(alike[at] - x) < 1e-12 and x >= dc.SIMILARITY for at, x in places.items())
            # Each similar window is reported, or shares shingles with one that is at least as similar.
            assert all(any(abs(a - at) < size and places[at] >= x for at in places) for a, x in alike.items() if x >= dc.SIMILARITY)
            found_any += len(places)
    assert found_any > 150


def test_items_in_a_row_are_found_one_by_one():
    item = " ".join(_words(random.Random(12), 50))
    got = list(dc.leaks_in_text(_index([item]), _shingles(" ".join([item] * 3))))
    assert [(at, bits, x) for _, at, bits, x in got] == [(0, 0, 1.0), (50, 0, 1.0), (100, 0, 1.0)]


def test_items_come_from_the_block_lookup_alone():
    item = " ".join(_words(random.Random(13), 50))
    index = _index([item])
    for _, blocks in index.by_size.values():
        blocks.near = [np.zeros_like(near) for near in blocks.near]
    assert not list(dc.leaks_in_text(index, _shingles(item)))


def test_blocks_find_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(14)
    prints = rng.integers(0, 2**63, 300, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n % 30, replace=False)) for n in range(300)], np.uint64)
    window, item, distance = dc.BlockIndex(prints).search(prints ^ flips)
    apart = np.bitwise_count((prints ^ flips)[:, None] ^ prints)
    assert {*zip(window.tolist(), item.tolist())} == {*map(tuple, np.argwhere(apart <= dc.RADIUS).tolist())}
    assert (apart[window, item] == distance).all()
