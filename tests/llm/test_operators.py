"""The corpus operators on small tables, against direct computations; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pytest

from loginlens.llm import (
    contamination, cross_entropy, licences, main_text, pieces, quality, quality_rules, similarity, suffixes,
    token_files, words,
)
from loginlens.operators import enrich

WORDS = [a + b for a in "the an of to re in st er".split() for b in "a ing ed ly or es on at is".split()]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, class_id string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return [base, base, " ".join(near), prose(2, 120), prose(3, 60) + " " + prose(9, 20) + " " + prose(4, 60),
            None, "", " \n ", "one", "one two three", prose(5, 3000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Null and empty texts, repeated texts, a null id, and a column that results also have."""
    rows = [(i, t, "en", "site", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, prose(6, 70), None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(documents, nothing, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.near_duplicates(documents).collect()}
    assert got[0] == got[1] == got[2] == (0, 2)
    sets = [shingles(t) for t in texts]
    for i, s in enumerate(sets):
        links = sum(len(s & o) >= 0.8 * len(s | o) for j, o in enumerate(sets) if j != i and s and o)
        assert got[i][1] == links
    assert len(got) == len(texts) + 1
    kept = similarity.drop_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(texts) + 1 - 2
    assert similarity.near_duplicates(nothing).count() == 0


def test_contained_items_are_found_in_long_texts(spark, documents, nothing, texts):
    items = spark.createDataFrame([(1, prose(9, 20)), (2, prose(77, 20)), (3, None), (4, ""), (1, prose(9, 20))],
                                  "item_id int, text string")
    found = contamination.find_passages(documents, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(4, 1, 1.0)] * 2
    assert contamination.drop_contaminated(documents, items).count() == len(texts)
    assert contamination.find_passages(nothing, items).count() == 0
    assert contamination.find_passages(documents, items.limit(0)).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(documents, texts):
    model = pieces.read_model()
    codec = pieces.PieceCodec(model)
    rng = random.Random(1)
    long = "".join(rng.choice(["the", "tion", "x", "ing", "...", "é", "aaaa"]) for _ in range(2500))
    for text in ["  a  b\n c ", "日本 😀", "tab\tq\r\n", long, "a" * 5000, *[t for t in texts if t]]:
        assert codec.encode(text).tolist() == codec.model.encode(text)
        assert codec.decode(codec.encode(text)) == text
    rows = {r.doc_id: r for r in pieces.decode_documents(pieces.encode_documents(documents, model), model).collect()}
    assert all(rows[i].text == (t or "") for i, t in enumerate(texts))


def test_pieces_of_many_texts_decode_as_one_by_one():
    codec = pieces.PieceCodec(pieces.read_model())
    broken = [codec.byte_ids[0xE9], codec.ids["a"]]  # made up for the test: a byte that begins no character
    ids = [[], None, codec.encode(" é  x").tolist(), broken, [0], [1, codec.ids[pieces.SPACE + "a"]]]
    got = codec.decode_all(pa.array([[5], *ids], pa.list_(pa.int32())).slice(1)).to_pylist()
    assert got == ["", None, " é  x", "\ufffda", "", "a"]
    assert codec.decode_all(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [None, ""]


def test_piece_ids_of_many_texts_are_found_together():
    codec = pieces.PieceCodec(pieces.read_model())
    texts = ["not part of the slice", " the  end\n\n of the line ", None, "", " ", "\n", "the▁end of", "中 é\0 the\n"]
    found = codec.encode_all(pa.array(texts).slice(1))
    assert found.to_pylist() == [codec.model.encode(t or "") for t in texts[1:]]
    assert codec.encode_all(pa.array([], pa.string())).to_pylist() == []
    beginning = codec.by_beginning["tion"]
    assert [size for size, _ in beginning] == sorted({n for n, _ in beginning}, reverse=True)
    assert {i for _, i in beginning if i is not None} == {codec.ids[p] for p in ("t", "ti", "tio", "tion") if p in codec.ids}


def test_token_files_give_every_token(documents, texts, nothing):
    definition = token_files.read_tokenizer()
    files = token_files.write_token_files(documents, definition, file_tokens=500)
    rows = {r.doc_id: r for r in token_files.read_token_files(files, "bigint").collect()}
    encoder = token_files.WordEncoder(definition)
    start = rows[None].n_tokens
    for i, text in enumerate(texts):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()
        assert (rows[i].start, rows[i].n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1
    for odd in ("it's THE end", "ÁB é", "x\x1cy z\x85q", "日本 12 3,4 's", "  a\t b "):
        assert encoder.encode(odd) == np.array(
            encoder.tokenizer.encode(odd, add_special_tokens=False).ids, "<u4").tobytes()
    ids = np.random.default_rng(0).integers(0, 70000, 3000)
    file = token_files.TokenFile(token_files.TokenFile.build(pa.array([1]), np.array([0, 3000]), ids))
    assert [file.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert file.tokens(511, 1600).tolist() == ids[511:1600].tolist()
    assert token_files.read_token_files(token_files.write_token_files(nothing, definition), "bigint").count() == 0


def test_many_texts_are_encoded_together():
    encoder = token_files.WordEncoder(token_files.read_tokenizer())
    texts = ["not part of the slice", "The end. the END... l'été", None, "", "été? 12 été?\n\nthe", "x\0y", "日本 Ünï|| the"]
    merged = []
    merge_plain = encoder._merge_plain
    encoder._merge_plain = lambda plain: merged.extend(plain.to_pylist()) or merge_plain(plain)
    found = encoder.encode_all(pa.array(texts).slice(1))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert sorted(merged) == sorted({"The", "end.", "the", "END...", "été?", "Ünï||"})
    assert encoder.encode_all(pa.array([], pa.string())) == []


def test_texts_of_fewer_words_than_a_window():
    for n_words in range(5):
        hashes, before = words.ngram_hashes(*words.word_hashes(pa.array(["a " * n_words])), 5)
        assert (len(hashes), before.tolist()) == (min(n_words, 1), [0, min(n_words, 1)])


def test_main_text():
    page = ("<nav>menu</nav><article><h1>T</h1><p>x &amp; y<p>a <b>b</b>c<aside>no</aside>"
            "<div class='comments'>reader</div></article><footer>f</footer><script>'</p>'</script>")
    assert main_text.page_blocks(page) == (["T", "x & y", "a bc"], [False] * 3)
    assert main_text.page_blocks(None) == ([], [])
    assert main_text.without_places("a b\n\nc d e f g h i j", [True, True], [1]) == "a\n\nj"
    assert main_text.without_places("a b\n\nc d", [False, True], [0]) == "a b"


@pytest.mark.parametrize("page", [
    "<form action='/'><div><article>{}</article></div></form>",
    "<div class='has-sidebar'><article>{}</article><div class='sidebar'>no</div></div>",
    "<article><div class='entry-header'><h1>One</h1></div><p>two three</p></article>",
    "<article><header class='header'><h1>One</h1></header><section id='related-work'>two three</section></article>",
    "<div class='elementor-widget'><main><p>One</p><p>two three</p></main></div><aside><article>no</article></aside>",
    "<form><p>One</p><p>two three</p></form><div class='comments'><article class='comment'>no</article></div>",
])
def test_articles_survive_their_wrappers(spark, page):
    page = page.format("<h1>One</h1><p>two three</p>")
    pages = spark.createDataFrame([(i, "http://h.example.com/", page) for i in range(4)], "page_id int, url string, html string")
    assert {r.text for r in main_text.extract_text(pages).collect()} == {"One\n\ntwo three"}


def test_boilerplate_that_a_host_repeats_is_removed(spark):
    notice = "Accept all cookies to go on reading this site"
    rows = [(i, "http://h.example.com/", f"<div>{notice}</div><div>{prose(20 + i, 9)}</div>") for i in range(4)]
    pages = spark.createDataFrame([*rows, (9, None, None)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    assert got == {i: prose(20 + i, 9) for i in range(4)} | {9: ""}


def test_repeated_doubtful_blocks_go_and_unique_ones_stay(spark):
    rows = [(i, "http://h.example.com/", f"<article><p>{prose(i, 9)}</p><div class='post-share'>Send this on</div></article>")
            for i in range(4)] + [(4, "http://h.example.com/", "<article><p>a</p><div class='share-prices'>rose today</div></article>")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    assert got == {i: prose(i, 9) for i in range(4)} | {4: "a\n\nrose today"}


def test_shared_runs_equal_brute_force(spark):
    rng = random.Random(8)
    parts = [prose(100 + i, 12) for i in range(6)]
    rows = []
    for i in range(40):
        blocks = [" ".join(rng.choice([*parts, prose(200 + 50 * i + j, 5)]) for _ in range(2)) for j in range(4)]
        rows.append((i, f"https://{'abc'[i % 3]}.example.com/{i}", "".join(f"<div>{b}</div>" for b in blocks), blocks))
    size = main_text.SHARED_TOKENS
    on_pages = {}
    for i, url, _, blocks in rows:
        tokens = " ".join(blocks).split()
        for at in range(len(tokens) - size + 1):
            on_pages.setdefault((i % 3, *tokens[at:at + size]), set()).add(i)
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    for i, _, _, blocks in rows:
        tokens = " ".join(blocks).split()
        drop = {at + k for at in range(len(tokens) - size + 1) for k in range(size)
                if len(on_pages[(i % 3, *tokens[at:at + size])]) >= main_text.SHARED_PAGES}
        kept, at = [], 0
        for block in blocks:
            kept.append(" ".join(w for k, w in enumerate(block.split(), at) if k not in drop))
            at += len(block.split())
        assert got[i] == "\n\n".join(filter(None, kept))
    assert main_text.extract_text(pages.limit(0)).count() == 0


def test_runs_that_articles_share_stay_and_are_counted(spark):
    passage = prose(7, 12)
    rows = [(i, "http://h.example.com/", f"<nav>menu</nav><article><p>{prose(i, 9)}</p><p>{passage if i < 4 else prose(60, 12)}</p></article>")
            for i in range(5)]
    pages = spark.createDataFrame([*rows, rows[4], rows[4], (9, None, None)], "page_id int, url string, html string")
    got = {r.page_id: (r.text, r.n_shared_words) for r in main_text.extract_text(pages).collect()}
    assert got == {i: (f"{prose(i, 9)}\n\n{passage}", 12) for i in range(4)} | {
        4: (f"{prose(4, 9)}\n\n{prose(60, 12)}", 0), 9: ("", 0)}


def test_a_host_with_several_suffix_arrays_has_the_same_shared_runs(spark, monkeypatch):
    rng = random.Random(5)
    parts = [prose(300 + i, 10) for i in range(30)]
    pages = spark.createDataFrame(
        [(i, f"http://{'ab'[i % 9 == 0]}.example.com/{i}", f"<{tag}><p>{prose(400 + i, 9)}</p><p>{rng.choice(parts)}</p></{tag}>")
         for i in range(90) for tag in [rng.choice(["div", "article"])]], "page_id int, url string, html string")
    whole = sorted(main_text.extract_text(pages).collect())
    assert 0 < sum(r.n_shared_words > 0 for r in whole) < 90
    monkeypatch.setattr(main_text, "ARRAY_BYTES", 2000)
    monkeypatch.setattr(main_text, "BROADCAST_RUNS", 0)
    assert sorted(main_text.extract_text(pages).collect()) == whole


def test_runs_that_a_suffix_array_leaves_out_count_where_they_decide(spark, monkeypatch):
    # Pages are dealt by a hash of their text: 24 with the passage to one array, a single one to the other.
    passage, rows, wanted = prose(500, 10), [], {0: 24, 1: 1}
    for i in range(500):
        text = f"{i} {prose(1000 + i, 9)}"
        array = int.from_bytes(blake2b(f"{text} {passage}".encode(), digest_size=8).digest(), "little") % 2
        if wanted[array]:
            wanted[array] -= 1
            text += " " + passage
        rows.append((i, "http://h.example.com/", f"<article>{text}</article>"))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    monkeypatch.setattr(main_text, "ARRAY_BYTES", sum(len(r[2]) for r in rows) * 2 // 3)
    assert Counter(r.n_shared_words for r in main_text.extract_text(pages).collect()) == {10: 25, 0: 475}


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(3)
    for n in (0, 1, 2, 50, 400):
        for letters in (1, 2, 30):
            ids = [rng.randrange(letters) for _ in range(n)]
            assert suffixes.suffix_array(np.array(ids, np.uint32)).tolist() == sorted(range(n), key=lambda i: ids[i:])


def test_quality_rules_count_as_plain_python_does(spark, documents, nothing, texts):
    lines = "a b c\nd e\na b c\n \n a b c\n#%x"
    df = documents.union(spark.createDataFrame([(50, lines, "", "", 0, ""), (51, "w " * 200, "", "", 0, "")], SCHEMA))
    rows = {r.doc_id: r for r in quality_rules.judge_documents(df, documents.select("doc_id")).collect()}
    assert (rows[50].n_words, rows[50].n_dup_lines, rows[50].n_symbols, rows[50].n_repeat_words) == (12, 1, 2, 9)
    assert rows[51].n_repeat_words == 200 and rows[51].base_failed and not rows[51].kept
    assert rows[5].n_words == 0 and rows[5].ratio is None and not rows[5].kept
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].word_chars) == (
            len((text or "").split()), sum(map(len, (text or "").split())))
    assert quality_rules.judge_documents(nothing, documents.select("doc_id")).count() == 0


def test_many_trusted_documents_give_the_same_ratios(spark, documents):
    source, targets = documents.select(documents.doc_id.alias("doc"), "text"), spark.range(4).toDF("target")
    broadcast = quality_rules.likelihood_ratios(source, targets)
    spark.conf.set(enrich.BROADCAST_ROWS_SETTING, "0")
    try:
        assert quality_rules.likelihood_ratios(source, targets) == broadcast
    finally:
        spark.conf.unset(enrich.BROADCAST_ROWS_SETTING)
    assert len(set(broadcast)) > 1


def test_licence_lines(spark, nothing):
    df = spark.createDataFrame([(1, "text\nReleased under the MIT licence!\nReleased under the MIT License."),
                                (2, None), (3, ""), (4, prose(1, 300))], "doc_id int, text string")
    assert [(r.doc_id, r.line, r.licence, r.dice) for r in licences.licence_notices(df).collect()
            if r.dice == 1] == [(1, 2, "MIT", 1.0)]
    assert licences.licence_notices(nothing).count() == 0


def test_classifier_and_language_models_tell_noise_from_prose(spark, nothing):
    good = [(i, prose(i, 80), "en", f"s{i % 3}", 0, "") for i in range(60)]
    bad = [(100 + i, prose(i, 80).upper().replace(" ", "!! "), "en", None, 0, "") for i in range(30)]
    df = spark.createDataFrame(good + bad, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)] + [(100 + i, 0) for i in range(0, 30, 2)]
                                   + [(None, 1), (7, None)], "doc_id bigint, quality int")
    assert all(r.kept == (r.doc_id < 100) for r in quality.score_documents(df, labels).collect())
    assert quality.drop_bad(df, labels).count() == 60
    assert quality.score_documents(nothing, labels).count() == 0
    scores = {r.doc_id: r.score for r in cross_entropy.score_documents(
        df, labels.where("quality = 1").select("doc_id")).collect()}
    assert max(s for i, s in scores.items() if i < 100) < min(s for i, s in scores.items() if i >= 100)
    assert cross_entropy.score_documents(nothing, labels).count() == 0


def test_language_models_hold_rare_words_of_a_large_corpus(spark):
    texts = [*(prose(i, 40_000) for i in range(4)), "seldom seen wording", "seldom seen elsewhere", "", None]
    counts = [Counter(), Counter()]  # of the target, the first and the fifth text, and of all
    for i, text in enumerate(texts):
        tokens = (text or "").split()
        for model in counts[0 if i in (0, 4) else 1:]:
            model.update(tokens)
            model.update(zip([None, *tokens], tokens))
            model.update(("before", w) for w in [None, *tokens][:len(tokens)])
            model["tokens", ] += len(tokens)
    size = len({w for t in texts for w in (t or "").split()})

    def loss(model, before, now):
        alone = (model[now] + 1) / (model["tokens", ] + size)
        return -math.log(0.7 * model[before, now] / max(model["before", before], 1) + 0.3 * alone)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    targets = spark.createDataFrame([(0,), (4,), (4,), (None,), (1 << 40,)], "doc_id bigint")
    for options in {}, {"chunk_tokens": 50_000}:
        rows = {r.doc_id: r for r in cross_entropy.score_documents(df, targets, **options).collect()}
        assert len(rows) == len(texts) and rows[6].score is rows[7].score is None
        for i, text in enumerate(texts[:6]):
            tokens = text.split()
            want = [sum(loss(m, *p) for p in zip([None, *tokens], tokens)) / len(tokens) for m in counts]
            assert [rows[i].target_loss, rows[i].background_loss] == pytest.approx(want)
            assert rows[i].n_tokens == len(tokens)


def test_licence_notices_over_line_breaks_and_inside_paragraphs(spark):
    name = "MIT", "GPL-3.0", "BSD-3-Clause"
    longest = {n: max((t for k, _, t in licences.TEMPLATES if k == n), key=len) for n in name}
    rows = [(i, f"{prose(i, 30)}\n\n{textwrap.fill(longest[n], 80)}\n{prose(9, 30)}") for i, n in enumerate(name)]
    rows += [(3, f"{prose(3, 20)}. Released under the MIT License. {prose(4, 20)}"),
             (4, "Released under the MIT License.\nReleased under the MIT License."),
             (5, "one word\n\nlicence"), (6, "word")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.line, r.licence, r.dice) for r in got) == [
        *((i, 2, n, 1.0) for i, n in enumerate(name)), (3, 0, "MIT", 1.0), (4, 0, "MIT", 1.0), (4, 1, "MIT", 1.0)]


def test_notices_name_their_own_licence(spark):
    notices = [
        ("This project is licensed under the terms of the ISC license.", ["ISC"]),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]), ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This work is licensed under the GNU General Public License.", ["GPL"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", ["CC-BY-ND-4.0"])]
    notices += [(text, [name]) for name, _, text in licences.TEMPLATES]
    rows = [(i, f"{prose(i, 9)}. {text} {prose(i, 9)}", "x") for i, (text, _) in enumerate(notices)]
    df = spark.createDataFrame(rows + rows, "doc_id int, text string, dice string")
    got = {}
    for r in licences.licence_notices(df).collect():
        got.setdefault(r.doc_id, []).append(r.licence)
    assert [got.get(i, []) for i in range(len(notices))] == [names for _, names in notices]


def test_short_items_are_found_inside_long_documents(spark):
    rows = [(1, f"{prose(1, 900)} blue moon rising {prose(2, 900)}"), (2, "blue moon rising"), (3, "rising blue moon"),
            (4, f"{prose(3, 50)} one two three four"), (5, "hello"), (6, "hello hello"), (7, None)]
    items = [("a", "blue  moon\nrising"), ("b", "one two three four"), ("c", "hello"), ("d", "blue moon rising"), ("e", None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = sorted((r.doc_id, r.item_id, r.containment) for r in contamination.find_passages(documents, benchmark).collect())
    assert got == [(1, "a", 1.0), (1, "d", 1.0), (2, "a", 1.0), (2, "d", 1.0), (4, "b", 1.0), (5, "c", 1.0)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(documents, benchmark).collect()) == [3, 6, 7]


def test_section_rates_leave_out_the_document_itself(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("abc") if i % 9 else None, rng.choice("xy"), rng.random()) for i in range(80)] + [(80, "z", "x", 0.9)]
    got = {r.doc: r.rate for r in quality.with_section_rates(
        spark.createDataFrame(rows, "doc int, site string, section string, good double")).collect()}

    def mean(values):
        return sum(values) / len(values)

    sites, sections = {}, {}
    for _, site, section, good in rows:
        sites.setdefault(site, []).append(good)
        sections.setdefault((site, section), []).append(good)
    overall = mean([r[3] for r in rows])

    def pull(groups, centre):
        spread = sum(len(v) * (mean(v) - centre(k)) ** 2 for k, v in groups.items()) / len(rows)
        return min(max(overall * (1 - overall) / spread - 1, 1), 1e4)

    a = pull(sites, lambda _: overall)
    b = pull(sections, lambda k: (sum(sites[k[0]]) + a * overall) / (len(sites[k[0]]) + a))
    for doc, site, section, good in rows:
        of_site, of_section = sites[site], sections[site, section]
        centre = (sum(of_site) - good + a * overall) / (len(of_site) - 1 + a)
        assert got[doc] == pytest.approx((sum(of_section) - good + b * centre) / (len(of_section) - 1 + b))


def test_altered_notices_equal_a_direct_comparison(spark):
    """The best of all runs of words, by the Dice coefficient of their pairs."""
    def pairs(text):
        found = re.sub(r"[^\w\n]+", " ", text.lower()).split()
        return list(zip(found, found[1:]))

    name, keys, notice = next(t for t in licences.TEMPLATES if t[0] == "ISC" and len(t[2]) > 99)
    rng, rows, want = random.Random(4), [], {}
    template, needed = set(pairs(notice)), {p for k in keys for p in pairs(k)}
    for i in range(60):
        altered = [w for w in notice.split() if rng.random() > i / 300]
        for _ in range(i // 6):
            altered.insert(rng.randrange(len(altered)), rng.choice(WORDS))
        text = f"{prose(i, 20)} {' '.join(altered)} {prose(i + 90, 20)}"
        found = pairs(text)
        best = max((2 * len(run & template) / (len(run) + len(template)) for a in range(len(found)) if found[a] in template
                    for b in range(a, len(found)) if found[b] in template
                    for run in [set(found[a:b + 1])] if needed <= run), default=0)
        rows.append((i, text))
        if best >= licences.MIN_DICE:
            want[i] = best
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.dice for r in licences.licence_notices(df, [(name, keys, notice)]).collect()}
    assert 5 < len(want) < 55 and got == pytest.approx(want)
