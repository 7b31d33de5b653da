import re
from collections import defaultdict

import pytest
import xxhash

from lakeshelf.llm import exact_dedup, repeated_passages, simhash


def test_exact_copies_match_grouping_by_text(docs, texts):
    groups = defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in texts.items()}
    for i, text in texts.items():
        groups[plain[i]].append((-len(text or ""), i))
    found = exact_dedup.mark_copies(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {
        i: (min(groups[plain[i]])[1], len(groups[plain[i]])) for i in texts}
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(group)[1] for group in groups.values())


@pytest.mark.parametrize("group_bytes", [64 << 20, 4000])
def test_repeated_passages_match_a_search_for_every_string(docs, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = b"x" * 50
        seen.update(strings)
        expected[i] = len(data), gone.count(b"x"), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(data, gone) if not g)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_rows_with_one_id_keep_their_passages(spark):
    text = "one long passage that is certainly longer than fifty bytes in all"
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    found = repeated_passages.remove_repeated_passages(rows).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 0, len(text)]


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(prints, distance):
    root = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return root


def test_near_copies_match_a_comparison_of_all_pairs(docs, texts):
    prints = {i: fingerprint(text) for i, text in texts.items()}
    found = simhash.near_copy_groups(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == components(prints, 3)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(components(prints, 3).values())


def test_links_reach_over_large_groups_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    prints = {k: (k * 0x0101 & 0xFFFF) | (k % 7) << 40 for k in range(150)}
    rows = spark.createDataFrame([(v,) for v in set(prints.values())], "fingerprint long")
    root = {v: v for v in prints.values()}
    for row in simhash.near_pairs(rows).collect():
        assert (row["a"] ^ row["b"]).bit_count() <= 64
        a, b = root[row["a"]], root[row["b"]]
        root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    expected = components({v: v for v in prints.values()}, 3)
    assert root == expected


def test_empty_tables(no_docs):
    assert exact_dedup.mark_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert simhash.near_copy_groups(no_docs).count() == 0
