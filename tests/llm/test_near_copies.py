"""Near copies and connected components against plain searches over all pairs."""

import random

import pytest
import xxhash

from bazaar.llm.components import connected_components
from bazaar.llm.near_copies import drop_near_copies, fingerprint, near_copy_groups


def plain_fingerprint(text, words=3):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        found = found.replace(white, " ")
    found = [word for word in found.split(" ") if word]
    runs = [found[i:i + words] for i in range(len(found) - words + 1)] if len(found) >= words else [found] * bool(found)
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    """Smallest reachable node of every node, by repeated merging."""
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    return group


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "a b c", "É b C\x0bd e f É g", "x " * 70_000])
def test_fingerprint_equals_plain_one(text):
    assert fingerprint(text, 3) % 2 ** 64 == plain_fingerprint(text)


def test_components_equal_plain_merging(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(n, n + 1) for n in range(100, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = plain_groups({n for pair in pairs for n in pair}, pairs)
    assert found == {node: least for node, least in expected.items() if node != least}


def test_components_of_nothing(spark):
    links = spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")
    assert connected_components(links).count() == 0


def test_groups_equal_search_over_all_pairs(documents):
    rng = random.Random(5)
    words = [f"word{n}" for n in range(300)]
    rows, text = [], []
    for doc_id in range(120):
        if doc_id % 6 == 0:
            text = rng.choices(words, k=200)
        else:
            text = text[:]
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((doc_id, " ".join(text)))
    rows += [(900, None), (901, ""), (902, "  "), (903, rows[0][1].upper()), (904, "short"), (905, "short")]
    rng.shuffle(rows)
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    ids = sorted(prints)
    linked = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_groups(ids, linked)
    found = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in near_copy_groups(documents(*rows)).collect()}
    assert found == {doc_id: (prints[doc_id], expected[doc_id]) for doc_id in ids}
    assert len(linked) > 20 and expected[902] == 900
    kept = sorted(r.doc_id for r in drop_near_copies(documents(*rows)).collect())
    assert kept == sorted(set(expected.values()))


def test_odd_rows(spark, documents):
    rows = documents((1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "lonely words here"))
    groups = near_copy_groups(rows.withColumnRenamed("source", "fingerprint")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert drop_near_copies(rows).count() == 4
    assert near_copy_groups(documents((1, "a")).limit(0)).count() == 0


def test_odd_distance_is_refused(documents):
    with pytest.raises(ValueError):
        near_copy_groups(documents((1, "a")), max_distance=3)
