"""Fingerprints and groups equal a row-by-row computation."""

import random
import re

import pytest
import xxhash

from tessera.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest index reachable from each fingerprint, by comparing all pairs until nothing changes."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if group[j] < group[i] and (a ^ b).bit_count() <= max_bits:
                    group[i], changed = group[j], True
    return group


TEXTS = [None, "", " \n\t", "One", "one", "one two", "One Two three", "É é Ünder x", "a b c d e f g", "x " * 700, "q\x0bw\x0ce\x1fr t"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text, monkeypatch):
    assert simhash.fingerprint(text) == plain_fingerprint(text)
    monkeypatch.setattr(simhash, "_WINDOW_BYTES", 3)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
@pytest.mark.parametrize("block_rows", [2048, 7])
def test_links_connect_all_near_prints(spark, max_bits, block_rows):
    rng = random.Random(max_bits)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(12):
        seed = rng.getrandbits(64)
        prints.add(seed)
        for _ in range(14):  # chains and clusters around a seed
            seed ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 5)))
            prints.add(seed)
        prints |= {seed ^ 1 << rng.randrange(64) for _ in range(60)} if rng.random() < 0.2 else set()
    prints = sorted(prints)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fp bigint"), max_bits, block_rows).collect()
    at = {p: i for i, (p,) in enumerate(signed)}
    group = list(range(len(prints)))
    for _ in prints:
        for r in links:
            a, b = at[r.src], at[r.dst]
            assert (prints[a] ^ prints[b]).bit_count() <= max_bits
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(prints, max_bits)


def test_links_do_not_depend_on_row_order(spark):
    """A task that runs again gets its rows in another order and has to return the same links."""
    rng = random.Random(5)
    centre = rng.getrandbits(62)
    rows = sorted({(centre ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62),) for _ in range(400)})
    found = []
    for _ in range(2):
        rng.shuffle(rows)
        found.append({*simhash.near_links(spark.createDataFrame(rows, "fp bigint")).collect()})
    assert found[0] == found[1] and found[0]


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = TEXTS + [base, base.upper(), base + " end", base.replace("word7 ", "other "), base[:900], base]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(100, None, None), (None, "only here", None)]
    rows += [(None, "no id either", None), (100, "another text under a used id", None), (None, base, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = simhash.near_duplicates(df).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = plain_groups(prints, 3)
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted((str(r[0]), p, str(ids[g])) for r, p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == expected
    kept = simhash.keep_one_per_group(df).collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(i) for i in ids.values())
    assert simhash.near_duplicates(df.limit(0)).count() == 0
