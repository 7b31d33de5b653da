"""Every column of the queries over a folder of tables, against plain Python on the same texts."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshelf.llm import queries
from tests.llm.test_copies import fingerprint

# Addresses and numbers made up for the test, some of them deliberately malformed.
PERSONAL = ["mail a.b+c@mail.example.org. or x@y, 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
            "+44 (0)20 7946 0958 é +12 1.2.3.4.5.6.7.8", "\U0001f600 4111-1111-1111-1111@a.b +1 2.3.4.5 678 901"]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def rows(texts):
    """Text by id: the shared invented ones, and some with personal data, symbols and repeated lines."""
    more = [*PERSONAL, "a # line\nb | line\na # line\n\n\na # line", "good & bad " * 40]
    return {i: text or "" for i, text in texts.items()} | {100 + n: text for n, text in enumerate(more)}


@pytest.fixture(scope="module")
def folder(spark, texts, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    made = [(i, texts.get(i, text), None, "web", len(text)) for i, text in rows.items()]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(1, 30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(table):
    return {row["doc_id"]: row for row in table.collect()}


def test_encoded_and_decoded_digests(spark, folder, rows, tokenizers_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizers_folder}/byte_bpe_50k.json")
    found = by_id(queries.bpe_round_trip(spark, folder))
    for i, text in rows.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(found[i]) == (i, len(ids), sha(",".join(map(str, ids))), sha(decoded))
    assert len(found) == len(rows)


def test_stored_and_packed_tokens(spark, folder, rows, tokenizers_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizers_folder}/word_bpe_49k.json")
    stored, start = by_id(queries.stored_tokens(spark, folder)), 0
    pieces = {(r["doc_id"], r["piece"]): r for r in queries.packed_sequences(spark, folder).collect()}
    n_pieces = 0
    for i in sorted(rows):
        ids = tokenizer.encode(rows[i], add_special_tokens=False).ids + [1]
        assert tuple(stored[i])[:4] == (i, start, len(ids), crc(ids))
        start += len(ids)
        for k, at in enumerate(range(0, len(ids), 4096)):
            piece, n_pieces = pieces[i, k], n_pieces + 1
            assert (piece["start"], piece["length"], piece["ids_crc32"]) == (at, len(ids[at:at + 4096]), crc(ids[at:at + 4096]))
    assert len(pieces) == n_pieces and len(stored) == len(rows)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_spans(spark, folder, rows):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}
    found, seen = by_id(queries.personal_data(spark, folder)), set()
    for i, text in rows.items():
        spans = sorted((m.start(), number, f"{kind}:{m.start()}:{m.end()}") for number, (kind, (pattern, holds)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text) if holds(m[0]))
        counts = [sum(number == n for _, number, _ in spans) for n in range(4)]
        seen |= {number for _, number, _ in spans}
        assert tuple(found[i])[:6] == (i, *counts, sha(",".join(s for *_, s in spans)))
        assert {s for *_, s in spans} <= set(found[i]["spans"].split(","))
    assert seen == {0, 1, 2, 3}


def test_shards(spark, folder, rows):
    found = by_id(queries.shards(spark, folder))
    assert {i: (r["size"], r["text_crc32"], r["law"]) for i, r in found.items()} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode()), "bytes") for i, t in rows.items()}
    for shard in {r["shard"] for r in found.values()}:
        slots = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert 0 <= shard < 40 and slots == list(range(len(slots)))


def test_quality_counts(spark, folder, rows):
    found = by_id(queries.quality_report(spark, folder))
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 2000 else None
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if often is not None:
            repeated = {k + n for k, w in enumerate(windows) if w in often for n in range(3)}
            assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * row["n_repeat_words"] > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_digests_of_copies(spark, folder, rows):
    copies, near = by_id(queries.exact_copies(spark, folder)), by_id(queries.near_copies(spark, folder))
    for i, text in rows.items():
        assert copies[i]["text_sha256"] == sha(re.sub(r"[\x20\x09-\x0D]", "", text))
        assert copies[i]["kept"] == (copies[i]["keep_id"] == i)
        assert near[i]["fingerprint"] == f"{fingerprint(text):016x}"
    kept = by_id(queries.documents_without_repeats(spark, folder))
    assert kept[1]["kept_sha256"] == sha(rows[1]) and kept[33]["kept_sha256"] == sha(b"")  # 33 repeats 3
    assert (kept[33]["n_bytes"], kept[33]["n_removed"], kept[33]["n_spans"]) == (len(rows[3].encode()), len(rows[3].encode()), 1)


def test_toxicity_columns(spark, folder, rows):
    found = by_id(queries.toxic_texts(spark, folder))
    assert set(found) == set(rows)
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_pipeline_keeps_one_good_document_of_each_kind(spark, tmp_path, tokenizers_folder):
    draw = random.Random(8)
    words = [a + b for a in ("mo", "ta", "ri", "ven", "lu", "sha") for b in ("ra", "den", "sil", "ko", "m", "ster", "ply")]
    good = {i: " ".join(draw.choices(words, k=400)) for i in range(100)}
    bad = {i: " ".join(w + draw.choice(["$$$", "###"]) for w in draw.choices(words, k=400)) for i in range(100, 200)}
    extra = {200: f" {good[1]}", 201: good[2].replace(" ", "  ", 1), 202: None, 203: "", 204: f"{good[3]} end", 205: f"{good[3]} a@b.example"}
    made = [(i, text, None, None, len(text or "")) for i, text in (good | bad | extra).items()]
    docs = spark.createDataFrame(made + made[:5], "doc_id long, text string, lang string, source string, n_chars int")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(packed.doc_id)
    assert not kept & {*bad, 202, 203}
    assert {*good} - {1, 2, 3} <= kept  # of copies, the longer text stays
    assert {200, 201} <= kept and not {1, 2} & kept
    assert len(kept & {3, 204, 205}) == 1 and len(packed) == len(kept)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    masked = corpus_pipeline.mask_personal_data(spark, docs.where("doc_id = 205"), folder).first()
    assert masked["text"] == f"{good[3]} [email]" and masked["n_chars"] == len(masked["text"])
