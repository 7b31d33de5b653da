from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeshelf.llm import alignment
from lakeshelf.llm.bpe import ByteBpe


@pytest.fixture(scope="module")
def files(tokenizers_folder):
    return f"{tokenizers_folder}/byte_bpe_50k.json", f"{tokenizers_folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def expected(texts, files):
    """Groups and links of each text, found token by token on the whole text."""
    a, a_bytes = Tokenizer.from_file(files[0]), ByteBpe(files[0]).token_bytes
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    found = {}
    for i, text in texts.items():
        sides = []
        if text:
            sides.append([(k, a_bytes[k]) for k in a.encode(" " + text, add_special_tokens=False).ids])
            sides.append([(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
                          for k in b.encode(text)])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            found[i] = "", []
            continue
        owners = [[n for n, (_, token) in enumerate(side) for _ in token] for side in sides]
        links = sorted(set(zip(*owners)))
        groups, last_a, last_b = [], -1, -1
        for p, q in links:
            if p != last_a and q != last_b:
                groups.append(([], []))
            if p != last_a:
                groups[-1][0].append(sides[0][p][0])
            if q != last_b:
                groups[-1][1].append(sides[1][q][0])
            last_a, last_b = p, q
        found[i] = (";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
                    [(sides[0][p][0], sides[1][q][0]) for p, q in links])
    return found


def test_groups_and_counts_match_a_comparison_byte_by_byte(docs, expected, files):
    counts = Counter(link for _, links in expected.values() for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = alignment.count_links(alignment.align(docs, *files)).collect()
    assert len(rows) == len(expected)
    assert sum(bool(links) for _, links in expected.values()) > 35
    for row in rows:
        groups, links = expected[row["doc_id"]]
        assert row["groups"] == groups
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(g.split("|")[k].split(",")) for g in groups.split(";")) if groups else 0
                                                 for k in (0, 1))
        assert row["n_links"] == len(links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)
        assert row["count_sum"] == sum(counts[link] for link in links)


def test_a_long_document_walked_from_several_places(docs, expected, files, monkeypatch):
    monkeypatch.setattr(alignment, "LANE_TOKENS", 3)
    pair = alignment.TokenizerPair(*files)
    ids, texts = zip(*[(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()])
    groups, _, links = alignment.align_batch(pair, list(texts))[3:]
    assert dict(zip(ids, groups.to_pylist())) == {i: g for i, (g, _) in expected.items()}
    assert {i: sum(n) for i, n in zip(ids, links.to_pylist())} == {i: len(x) for i, (_, x) in expected.items()}


def test_several_blocks_of_rows_share_their_counts(docs, files, monkeypatch):
    aligned = alignment.align(docs, *files).drop("groups")
    whole = {r["doc_id"]: r for r in alignment.count_links(aligned).collect()}
    monkeypatch.setattr(alignment, "BLOCK_ROWS", 2)
    assert {r["doc_id"]: r for r in alignment.count_links(aligned).collect()} == whole


def test_empty_table(no_docs, files):
    assert alignment.count_links(alignment.align(no_docs, *files)).count() == 0
