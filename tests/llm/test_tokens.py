import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshelf.llm import bpe, packing, token_files, word_tokens


@pytest.fixture(scope="module")
def word_ids(texts, tokenizers_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizers_folder}/word_bpe_49k.json")
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in texts.items()}


def test_bpe_gives_the_ids_of_the_tokenizers_library_and_the_text_back(docs, texts, tokenizers_folder):
    path = f"{tokenizers_folder}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    found = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["decoded"] == (texts[row["doc_id"]] or "")


def test_merges_take_the_lowest_rank_and_then_the_leftmost_pair():
    assert bpe.merge_pairs([1, 1, 1], {(1, 1): (0, 2)}) == [2, 1]
    assert bpe.merge_pairs([1, 2, 3], {(1, 2): (1, 9), (2, 3): (0, 8), (1, 8): (2, 7)}) == [7]


def test_packing_places_every_token_once_without_gaps(docs, word_ids, tokenizers_folder):
    rows = packing.pack(packing.token_pieces(docs, f"{tokenizers_folder}/word_bpe_49k.json", 256), 256).toPandas()
    assert {i: rows[rows.doc_id == i].length.sum() for i in word_ids} == {i: len(ids) for i, ids in word_ids.items()}
    assert (rows.start == 256 * rows.piece).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 256 + 1


def test_packing_in_several_groups_repacks_what_is_left(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 128)
    pieces = spark.range(3000).selectExpr("id", "1 + id * 37 % 90 as length", "'old' as offset")
    rows = packing.pack(pieces, 100).toPandas()
    assert sorted(rows.id) == list(range(3000))
    assert rows.groupby("sequence_id").length.sum().max() <= 100
    at_once = packing.place(rows.length.to_numpy(), 100)[0].max() + 1
    assert rows.sequence_id.nunique() <= 1.03 * at_once


def test_token_store_round_trip(spark, docs, word_ids, tokenizers_folder, tmp_path):
    folder = f"{tmp_path}/store"
    token_files.write_tokens(docs, folder, f"{tokenizers_folder}/word_bpe_49k.json")
    before = 0
    for row in token_files.read_tokens(spark, folder).orderBy("doc_id").collect():
        assert row["start"] == before
        assert np.frombuffer(row["ids"], "<u4").tolist() == word_ids[row["doc_id"]]
        before += row["n_tokens"]
    assert before == sum(map(len, word_ids.values()))


def test_empty_tables(spark, no_docs, tokenizers_folder, tmp_path):
    words = f"{tokenizers_folder}/word_bpe_49k.json"
    assert bpe.encode(no_docs, f"{tokenizers_folder}/byte_bpe_50k.json").count() == 0
    assert packing.pack(packing.token_pieces(no_docs, words)).count() == 0
    token_files.write_tokens(no_docs, f"{tmp_path}/store", words)
    assert token_files.read_tokens(spark, f"{tmp_path}/store").count() == 0


def test_full_memory_forgets_only_words_not_asked_for_since(monkeypatch, tokenizers_folder):
    monkeypatch.setattr(word_tokens, "REMEMBERED_WORDS", 20)
    path, encoded = f"{tokenizers_folder}/word_bpe_49k.json", []
    encode = word_tokens.WordMemory._encoded
    monkeypatch.setattr(word_tokens.WordMemory, "_encoded", lambda self, word: encoded.append(word) or encode(self, word))
    texts = [f"common {' '.join(chr(97 + i) * n for n in range(1, 9))}, É{i}" for i in range(12)]
    found = word_tokens.WordTokenizer(path).encode([*texts, texts[0]])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [Tokenizer.from_file(path).encode(x).ids for x in [*texts, texts[0]]]
    assert encoded.count("common") == 1 and encoded.count("aaa") == 2
