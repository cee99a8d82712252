"""Groups equal those of all pairs compared one by one."""

import random

from xxhash import xxh64_intdigest

from scoreline.llm import simhash
from scoreline.llm.components import components


def groups(keys, linked):
    """Smallest key reachable from each."""
    out, changed = {k: k for k in keys}, True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and out[a] != out[b]:
                    out[a] = out[b] = min(out[a], out[b])
                    changed = True
    return out


def test_links_reach_exactly_what_all_pairs_do(spark):
    draw = random.Random(5)
    values = {0, 2**64 - 1, 2**63}
    while len(values) < 150:  # chains and clusters with distances from 1 to 5
        value = draw.choice([*values, draw.getrandbits(64)])
        for bit in draw.sample(range(64), draw.randint(1, 5)):
            value ^= 1 << bit
        values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r.node: r.root for r in components(simhash.near_links(table)).collect()}
    roots = {v: roots.get(v, v) for v in signed}
    truth = groups(list(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 3)
    assert len({(roots[v], truth[v]) for v in signed}) == len(set(roots.values())) == len(set(truth.values()))


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    draw = random.Random(6)
    base = [draw.choice("abcdefghijklmnop") * 3 for _ in range(400)]
    texts = ["", None, " \n", "One", "one two", "one two three", " ".join(base), " ".join(base), "\t".join(base).upper(),
             " ".join([*base[:-1], "é"]), "x " * 200_000, "\u00a0 a"]
    rows = spark.createDataFrame([*enumerate(texts), (6, texts[6]), (None, texts[6])], "doc_id long, text string")
    found = simhash.near_duplicate_report(rows).collect()
    assert len(found) == len(texts) + 2
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert all(prints[k] == expected_fingerprint(text) for k, text in enumerate(texts))
    truth = groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert all(r.component_id == truth[6 if r.doc_id is None else r.doc_id] for r in found)
    kept = simhash.one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(truth.values()))


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_report(rows).collect() == []


def test_long_chain_and_hub(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, 1000 + k) for k in range(1, 500)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(roots) == 801 and len({roots[k] for k in range(301)}) == 1 and len(set(roots.values())) == 2
