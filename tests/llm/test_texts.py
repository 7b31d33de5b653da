import random

from lakeshelf.llm import html_text, pii, quality, sharding


def kinds(text):
    return [(text[a:b], kind) for a, b, kind in pii.find_spans(text)]


def test_personal_data_of_each_kind():
    # Numbers and addresses are made up for the test.
    assert kinds("to a.b@mail.example.org, from 10.0.0.255") == [("a.b@mail.example.org", "email"), ("10.0.0.255", "ip")]
    assert kinds("10.0.0.256 1.2.3") == []
    assert kinds("card 4111 1111 1111 1111 or 4111 1111 1111 1112") == [("4111 1111 1111 1111", "card")]
    assert kinds("card 4111-1111-1111-1111.") == [("4111-1111-1111-1111", "card")]
    assert kinds("ring +44 (0)20 7946 0958 now") == [("+44 (0)20 7946 0958", "phone")]
    assert kinds("iban GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32") == [("GB82 WEST 1234 5698 7654 32", "iban")]
    assert kinds("phone 555 010 4477") == [("555 010 4477", "local_phone")]
    assert kinds("order 555 010 4477") == []


def test_account_numbers_before_capitals_and_digits():
    # Account numbers from public format examples, in sentences made up for the test.
    spanish, austrian, german = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"
    assert kinds(f"IBAN {spanish} BIC CAIXESBB") == [(spanish, "iban")]
    assert kinds(f"{austrian} 2021 1000 EUR") == [(austrian, "iban")]
    assert kinds(f"{spanish.replace(' ', '')} BIC CAIXESBB") == [(spanish.replace(" ", ""), "iban")]
    assert kinds(f"{austrian} {spanish} {german} BIC") == [(austrian, "iban"), (spanish, "iban"), (german, "iban")]
    assert kinds(f"AB12 CODE 2021 {spanish}") == [(spanish, "iban")]
    assert kinds("ES92 2100 0418 4502 0005 1332 BIC CAIXESBB") == []
    text = f"pay to {spanish} BIC CAIXESBB"
    assert pii.mask(text, pii.find_spans(text)) == "pay to [iban] BIC CAIXESBB"


def test_long_runs_without_personal_data_are_read_in_linear_time():
    assert kinds("a" * 300_000 + " " + "1" * 300_000) == []


def test_masking_keeps_rows_and_other_columns(docs, texts, no_docs):
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == texts
    assert pii.mask("x a@b.cc 1.2.3.4", pii.find_spans("x a@b.cc 1.2.3.4")) == "x [email] [ip]"
    assert pii.personal_data(no_docs).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(docs, texts, no_docs):
    rows = sharding.deal(docs, 5).toPandas()
    assert sorted(rows.doc_id) == sorted(texts)
    assert dict(zip(rows.doc_id, rows["size"])) == {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.deal(no_docs, 5).count() == 0


def test_one_text_in_most_rows_is_spread_over_shards(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, repeat(cast(id as string), 20), repeat('copy', 25)) as text")
    sizes = sharding.deal(rows, 8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_many_short_rows_are_spread_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 1000)
    monkeypatch.setattr(sharding, "TOGETHER_SHARE", 0.2)
    rows = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, '', repeat(cast(id as string), 400)) as text")
    counted, assign = [], sharding.assign_ranges

    def count(*args):
        found = assign(*args)
        counted.append(found[2])
        return found

    monkeypatch.setattr(sharding, "assign_ranges", count)
    dealt = sharding.deal(rows, 8).toPandas()
    assert counted[0].max() >= 10_000 and counted[-1].max() <= 2000 and counted[-1].sum() == 30_000
    assert len(dealt) == dealt.doc_id.nunique() == 30_000
    assert dealt[dealt["size"] == 16].shard.nunique() == 1  # copies that fill little of a shard stay together
    for _, shard in dealt.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_quality_counts_and_verdicts_on_held_out_texts(spark, docs, no_docs):
    draw = random.Random(3)
    words = [a + b for a in ("mo", "ta", "ri", "ven", "lu") for b in ("ra", "den", "sil", "ko", "m", "ster")]
    good = [" ".join(draw.choices(words, k=80)) for _ in range(200)]
    bad = [" ".join(w + draw.choice(["$$$", "###"]) for w in draw.choices(words, k=80)) for _ in range(200)]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i == 7 else int(i < 200)) for i in range(400) if i % 2], "doc_id long, quality int")
    model = quality.train(rows, labels)
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_report(rows, model).collect()}
    assert all(kept[i] == (i < 200) for i in range(0, 400, 2))
    report = {r["doc_id"]: r for r in quality.quality_report(docs, model).collect()}
    assert [report[38][c] for c in quality.COUNTS] == [300, 600, 0, 0, 300] and report[38]["base_failed"]
    assert [report[36][c] for c in quality.COUNTS] == [0] * 5 and not report[36]["kept"]
    assert report[32]["n_dup_lines"] == 1
    assert quality.drop_poor(docs, model).columns == docs.columns
    assert quality.quality_report(no_docs, quality.train(no_docs, labels)).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>No</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>One <b>bold</b>\n line.<br>"
            "<p>Two.</article><aside>Also read</aside><section id='comments'><p>Nice one, thanks!</p></section>"
            "<footer>&copy; me</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert found == {1: "A & B\n\nOne bold line.\n\nTwo.", 2: "", 3: "", 4: ""}
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_short_article_blocks_stay_next_to_links():
    page = ("<article><h2>Ships</h2><p><a href='a'>All about the ships</a> here</p><p>They sail.</p>"
            "<ul><li><a href='b'>Source one</a></li><li><a href='c'>Two</a></li></ul></article><a href='d'>Next page</a>")
    assert html_text.main_text(page) == "Ships\n\nAll about the ships here\n\nThey sail.\n\nSource one\n\nTwo"


def test_unmarked_link_lists_and_notices_are_dropped():
    story = "The ship left the harbour early. " * 10
    page = (f"<p>Please log in first.</p><ul><li><a href='a'>Home</a></li><li><a href='b'>News</a></li></ul>"
            f"<h1>Ships</h1><p>{story}</p><p>They came back.</p><p>{story}</p><div><a href='c'>More ships and harbours</a></div>")
    assert html_text.main_text(page) == f"Ships\n\n{story.strip()}\n\nThey came back.\n\n{story.strip()}"


def test_layout_names_and_forms_do_not_hide_the_page():
    for start in ("<body class='no-sidebar'><article>", "<div class='content has-sidebar'>", "<div class='sidebar-left'><article>",
                  "<form><div>", "<form><h1>", "<html><head><title>No</title><body>", "<main><div class='widget'><article>"):
        assert html_text.main_text(f"{start}Ships sail.") == "Ships sail.", start
    page = "<div class='menu-left'><article>Ships sail.<div id='comments'><article>Nice!</article></div></article><aside>Buy</aside></div>"
    assert html_text.main_text(page) == "Ships sail."
    assert html_text.main_text("<p>Ships sail.</p><form>Your name</form><div class='ad'>Buy</div>") == "Ships sail."


def test_elements_without_end_tags_end_at_the_next_one():
    assert html_text.main_text("<p class='ad'>Buy<p>Ships sail.<ul><li class='ad'>Buy<li>Far.</ul>") == "Ships sail.\n\nFar."
    assert html_text.main_text("<table><tr><td class='menu'>Home<td>Ships<tr><td>sail.</table>") == "Ships\n\nsail."


def test_text_beside_links_outside_an_article_stays():
    page = "<p>Short story one.</p><p>See <a href='a'>this one</a></p><p>End.</p>"
    assert html_text.main_text(page) == "Short story one.\n\nSee this one\n\nEnd."


def test_names_that_only_contain_a_furniture_word_hide_nothing():
    for name in ("share-prices", "related-work", "header-image"):
        assert html_text.main_text(f"<article><p>One.</p><div class='{name}'>Two.</div></article>") == "One.\n\nTwo.", name
    for name in ("share-buttons", "related", "ad-slot-2", "cookie-notice", "comments_list"):
        assert html_text.main_text(f"<article><p>One.</p><div class='{name}'>Two.</div></article>") == "One.", name


def test_pages_that_break_off():
    for end in ("</article", "</", "<!-- not > closed", "<a href='x", "<!-- a --><!-- b"):
        assert html_text.main_text(f"<article>Ships sail.{end}").startswith("Ships sail."), end
        assert "<" not in html_text.main_text(f"<article>Ships sail.{end}").replace("</", ""), end
