import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeshelf.llm import ranked_search


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(texts, queries, k):
    """The best documents by scoring every one."""
    counts = {i: Counter(words(text)) for i, text in texts.items()}
    documents, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(word for c in counts.values() for word in c)
    rows = []
    for query, text in queries.items():
        scored = []
        for i, c in counts.items():
            m = 10 + 90 * c.total() * documents // total
            scored.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                                * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text))), i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1) if score]
    return rows


QUERIES = {1: "River, OLIVE stone!", 2: "été straße", 3: "unheard", 4: "", 5: None, 6: "shelf shelf lamp cloud 12 it s go north", 7: "á 中文"}


def table_of(spark, queries):
    return spark.createDataFrame([(i, text, 0) for i, text in queries.items()], "item_id int, text string, score int")


def test_best_matches_equal_a_full_scoring(spark, docs, texts):
    found = ranked_search.best_matches(docs, table_of(spark, QUERIES), 5).collect()
    assert sorted(map(tuple, found)) == best(texts, QUERIES, 5)


def test_full_buckets_and_blocks_of_queries_change_nothing(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKETS", 4)
    monkeypatch.setattr(ranked_search, "BATCH_ROWS", 6)
    queries = table_of(spark, QUERIES)
    found = ranked_search.best_matches(docs, queries.unionAll(queries), 3, queries_at_once=2).collect()
    assert sorted(map(tuple, found)) == best(texts, QUERIES, 3)


def test_bounds_save_most_of_the_scoring(texts, monkeypatch):
    scored = []
    keep = ranked_search.Searcher.keep
    monkeypatch.setattr(ranked_search.Searcher, "keep", lambda self, number, found: (scored.extend(found), keep(self, number, found)))
    many = [f"common word number{i} {'rare ' * (i == 500)}" for i in range(1000)]
    vocabulary = pa.array(["rare"])
    queries = ranked_search.Queries(pa.array([1]), [np.array([0])], vocabulary, np.array([7000]), 1000, 4000)
    searcher = ranked_search.Searcher(queries, 1)
    searcher.add(list(range(1000)), pa.array(many))
    assert searcher.best[0][0][1] == 500
    assert len(scored) == 1


def test_empty_tables(spark, docs, no_docs):
    assert ranked_search.best_matches(no_docs, table_of(spark, QUERIES), 5).count() == 0
    assert ranked_search.best_matches(docs, table_of(spark, QUERIES).limit(0), 5).count() == 0
