"""Corpus operators on small tables with odd rows, against plain statements of the result.

All texts, addresses and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from marketlens.llm.components import connected_components
from marketlens.llm.exact_dedup import distinct_documents, exact_duplicates
from marketlens.llm.html_text import extract_text, main_text
from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.license_scan import NOTICES, scan_licenses
from marketlens.llm.packing import pack_documents, plan_packing
from marketlens.llm.queries import vocabulary
from marketlens.llm.sentence_pieces import decode_pieces, encode_pieces
from marketlens.llm.similarity_join import similar_documents
from marketlens.llm.token_encoding import read_vocabulary, word_encoder
from marketlens.llm.token_files import (TokenFile, pack_ids, read_token_files, unpack_ids,
                                        write_token_files)
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.vector_search import top_inner_products
from marketlens.session import scratch_path

WORDS = "alpha beta gamma delta river stone cloud the a of is quiet".split()
# Extra columns whose names the operators use themselves.
COLUMNS = ("doc_id long, text string, lang string, hash string, node long, length int, "
           "kept boolean")


def make_docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "x", 1, 2, True) for i, t in zip(ids, texts)], COLUMNS)


def odd_texts(seed: int = 7) -> list[str | None]:
    """Ordinary, copied, edited, empty, null and very long texts."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n ", "One", "one two three", "ONE two three"]
    for _ in range(12):
        base = [draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(draw.randrange(5, 90))]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            copy = base.copy()
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append("\n".join(copy).upper() if draw.random() < 0.3 else "  ".join(copy))
    texts.append(" ".join(draw.choice(WORDS) for _ in range(60_000)))
    return texts + texts[6:9]


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_exact_duplicates(spark):
    texts = odd_texts()
    rows = exact_duplicates(make_docs(spark, texts))
    same: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        same.setdefault(text or "", []).append(i)
    expected = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in same.items() for i in g]
    assert values(rows, "*") == sorted(expected, key=repr)


def test_distinct_documents_keep_whole_rows(spark):
    docs = make_docs(spark, ["a", "a", None, "", "b", "b"], [1, 5, 2, 3, 4, 4])
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert values(kept, "doc_id", "text", "hash") == [(3, "", "x"), (4, "b", "x"), (5, "a", "x")]


def brute_groups(texts):
    sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("seed", [7, 8])
def test_similar_documents_match_brute_force(spark, seed):
    texts = odd_texts(seed)
    found = similar_documents(make_docs(spark, texts))
    assert values(found, "*") == sorted(brute_groups(texts), key=repr)


def test_similar_documents_in_a_family_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.similarity_join.FAMILY_BLOCK", 4)
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choice(WORDS) if draw.random() < 0.03 else w for w in base)
             for _ in range(40)]
    found = similar_documents(make_docs(spark, texts))
    assert values(found, "*") == sorted(brute_groups(texts), key=repr)


def test_similar_documents_without_ids_link_nothing(spark):
    found = similar_documents(make_docs(spark, ["a b c d e f"] * 3, [4, None, 9]))
    assert values(found, "*") == [(4, 2, 4), (9, 2, 4), (None, 2, None)]


def test_connected_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id a", "id + 1 b").union(
        spark.createDataFrame([(500, 400), (7, 7)], "a long, b long")).repartition(7)
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 4096 + 5, dtype=np.uint64)
    ids = ids.astype(np.uint32)
    data = pack_ids(ids, bits)
    assert len(data) == math.ceil(len(ids) * bits / 8)
    assert (unpack_ids(data, bits, len(ids)) == ids).all()


def whole_text_ids(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [np.array([*e.ids, 0], "<u4") for e in
            tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name, monkeypatch):
    monkeypatch.setattr("marketlens.llm.token_encoding.KEPT_WORDS", 50)
    draw = random.Random(5)
    pieces = ["ab", "Éa", " ", " ", "'s", "\n", ".", "!?", "\xa0", "7", "<|endoftext|>", "<|", "ſ", "漢",
              "\u0301", "\x1c", "\0", "\r"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(25))) for _ in range(3_000)]
    texts += ["x" * 5_000, "<|startoftext|> a<|endoftext|>b  <|endoftext|>"]
    path = vocabulary(name)
    encoded = word_encoder(path, read_vocabulary(path))(texts)
    assert [[*np.frombuffer(e, "<u4"), 0] for e in encoded] == [
        x.tolist() for x in whole_text_ids(name, texts)]


def test_token_files_hold_the_ids_in_document_order(spark):
    texts = [*odd_texts(), "a   b \n\n c ", "naïve café, 3.5", "<|endoftext|>", "tab\tand\0nul"]
    ids = list(range(len(texts)))[::-1]
    folder = scratch_path(spark, "files", unique=True)
    manifest = write_token_files(make_docs(spark, texts, ids), folder,
                                 vocabulary("byte_bpe_50k.json"), 50_257)
    encoded = dict(zip(ids, whole_text_ids("byte_bpe_50k.json", texts)))
    expected, start = [], 0
    for i in sorted(ids):
        expected.append((i, start, len(encoded[i]), zlib.crc32(encoded[i].tobytes())))
        start += len(encoded[i])
    assert values(read_token_files(manifest), "*") == sorted(expected, key=repr)
    file = TokenFile(manifest.orderBy("shard").first().path)
    last = int(file.doc_ids[-1])
    assert (file.ids(*file.starts[-2:].tolist()) == encoded[last]).all()


def test_packing_places_every_id_once(spark):
    texts = odd_texts()
    rows = pack_documents(make_docs(spark, texts), vocabulary("word_bpe_49k.json"), 64).collect()
    encoded = whole_text_ids("word_bpe_49k.json", texts)
    expected = [(i, n, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                for i, ids in enumerate(encoded) for n, at in enumerate(range(0, len(ids), 64))]
    assert sorted(tuple(r)[:5] for r in rows) == expected
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(map(len, encoded)) / 64 + 1


def test_packing_plan_pairs_large_pieces_first():
    runs = plan_packing({60: 2, 40: 2, 50: 3, 10: 4}, 100)
    assert max(r["sequence"] for r in runs) == 3  # 60+40 twice, 50+50, 50+4x10


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    texts = [*odd_texts(), " two  spaces ", "naïve ☃ 漢字"]
    encoded = encode_pieces(make_docs(spark, texts), path, chunk=5_000).cache()
    library = SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert found == {i: library.encode(t or "") for i, t in enumerate(texts)}
    decoded = encoded.select("doc_id", "restored", decode_pieces(encoded.ids, path).alias("text"))
    assert values(decoded, "*") == sorted(
        ((i, True, t or "") for i, t in enumerate(texts)), key=repr)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    models = fit_languages(docs.where("doc_id % 4 != 0"))
    found = identify_languages(docs.where("doc_id % 4 = 0"), models)
    right, accepted, total = found.selectExpr(
        "count_if(lang = lang_pred)", "count_if(accepted)", "count(*)").first()
    assert right >= 0.98 * total and accepted >= 0.98 * total
    odd = identify_languages(make_docs(spark, [None, "", "123 !?"]), models)
    assert values(odd, "lang_pred", "score", "accepted") == [("und", 0.0, False)] * 3
    assert fit_languages(make_docs(spark, ["no label"])) is None


def test_clean_texts_of_a_rare_language_are_accepted(spark, sf001):
    # Made-up words in Greek letters stand for a language with two calibration texts.
    draw = random.Random(3)
    words = ["".join(draw.choice("αβγδεζηθικλμ") for _ in range(draw.randrange(2, 8)))
             for _ in range(60)]
    texts = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(40)]
    ids = spark.range(10**6, 10**6 + 200)
    calibrating = "pmod(xxhash64(id, 'calibration'), 5) = 0"
    held = [r.id for r in ids.where(calibrating).limit(2).collect()]
    fitted = [r.id for r in ids.where(f"not {calibrating}").limit(20).collect()]
    rare = [*zip(fitted, texts), (held[0], texts[20]), (held[1], texts[20] + " " + words[0])]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    models = fit_languages(docs.union(spark.createDataFrame([(*r, "rare") for r in rare], docs.schema)))
    found = identify_languages(make_docs(spark, texts[21:]), models)
    assert values(found, "lang_pred", "accepted") == [("rare", True)] * 19


def test_licenses(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of "
              "this fine software and associated documentation files")
    texts = [None, "", "MIT License. The mit-license; GNU General\nPublic License", "mit", notice,
             "Été permit license", "apache license " * 3000, "MIT License"]
    rows = scan_licenses(make_docs(spark, texts, [0, 1, 2, 3, 4, 5, 6, 6])).collect()
    found = {(r.doc_id, r.n_words): tuple(r)[2:7] for r in rows}
    none = (0, None, None, "", "")
    assert found == {
        (0, 0): none, (1, 0): none, (2, 9): (3, 0, 6, "gpl,mit", "gpl,mit"), (3, 1): none,
        (4, 21): (0, None, None, "", "mit"), (5, 3): none,
        (6, 6000): (3000, 0, 5998, "apache", "apache"), (6, 2): (1, 0, 0, "mit", "mit")}
    assert all(0 <= r.score <= 1 for r in rows)


def test_license_notice_with_two_changed_words(spark):
    notice = next(text for text, label in NOTICES.items() if label == "mit").split()
    notice[7], notice[12] = "each", "our"
    texts = [" ".join(notice), "It is licensed under a creative agreement."]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(make_docs(spark, texts)).collect()}
    assert found == {0: ("mit", (len(notice) - 2) / len(notice)), 1: ("", 0.0)}


def test_page_texts(spark):
    page = """<html><head><title>Skip</title><script>var a = "</p>";</script></head><body>
      <header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use</div>
      <article><header><h1>The&nbsp;title</h1></header><p>First <b>bold
      text</b> &amp; more words to read here.<p>Short.<div class="comments">Nice post!</div>
      <form>Subscribe</form></article><aside>Other</aside><footer>&copy; me</footer></body>"""
    pages = spark.createDataFrame(
        [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "plain & simple <", 5),
         (5, "u", "<p>Only a paragraph</p><p>and another</p", 5)],
        "page_id long, url string, html string, text int")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    title = "The title\n\nFirst bold text & more words to read here.\n\nShort."
    assert found[1] == (title, len(title))
    assert found[2] == found[3] == ("", 0)
    assert found[4][0] == "plain & simple <"
    assert found[5][0] == "Only a paragraph\n\nand another"


@pytest.mark.parametrize("page", [
    "<main><h1>Title</h1><p>Intro</p><div>{}</div></main>",
    "<div><h1>Title</h1><p>Intro</p><div><section>{}</section></div></div>",
    "<article><h1>Title</h1><p>Intro</p></article><article>{}</article>"])
def test_page_text_keeps_what_stands_beside_the_longest_part(page):
    body = "A long body of many words. " * 40
    assert main_text(f"<body>{page.format(body)}</body>") == f"Title\n\nIntro\n\n{body.strip()}"


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>{}</article></div>',
    '<div class="layout sidebar"><div class="ad">Buy this</div><article>{}</article></div>',
    '<form id="search"><div class="ad">Buy this</div><div>{}</div></form>',
    '<div class="site-footer">About us</div><article>{}<div class="ad">Buy this</div></article>'])
def test_page_text_survives_the_names_around_it(page):
    body = ('<h2 id="related-work">Related work</h2><p>{0}</p><h2 id="search">Search</h2><p>{0}</p>'
            '<section id="menu-planning"><p>Menus</p></section>')
    words = "A long body of many words."
    found = main_text(f"<body>{page.format(body.format(words))}</body>")
    assert found == f"Related work\n\n{words}\n\nSearch\n\n{words}\n\nMenus"


@pytest.mark.parametrize("page,expected", [
    ("<html><head><title>Name</title><body><p>First.</p><p>Second.</p></body></html>", "First.\n\nSecond."),
    ("<head><meta charset=utf-8><p>First.<p>Second.", "First.\n\nSecond."),
    ("<ul><li class=ad>Buy<li>First.<li>Second.</ul>", "First.\n\nSecond."),
    ("<table><tr><td class=ad>Buy<td>First.<tr><td>Second.<table><tr><td>In</table></table>",
     "First.\n\nSecond.\n\nIn"),
    ("<dl><dt>First.<dd class=ad>Buy<dt>Second.</dl>", "First.\n\nSecond.")])
def test_page_text_with_end_tags_left_out(page, expected):
    assert main_text(page) == expected


def test_page_text_without_the_links_around_it():
    links = "".join(f"<div><a href=/{i}>Menu entry {i}</a></div>" for i in range(12))
    body = "<h2><a href=/>Title</a></h2>" + "<p>A long body of many <a href=/>linked</a> words.</p>" * 9
    assert main_text(f"<body>{links}{body}{links}</body>") == "\n\n".join(
        ["Title", *["A long body of many linked words."] * 9])


def test_page_text_of_a_huge_page_takes_little_memory():
    import tracemalloc

    tracemalloc.start()
    for page in ("<table>" + "<tr><td>A word" * 40_000, "<div>A word" * 20_000):
        assert main_text(page).count("A word") == page.count("A word")
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_url_rules(spark):
    urls = {"http://Shop.Example.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "https://other.com/en/": ("other.com", "/en/", "com/", "allow"),
            "https://other.com": ("other.com", "", None, "allow"),
            "http://a.net/es/#t": ("a.net", "/es/", "net/es/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "no scheme.com/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls] * 2)],
                                  "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate([*urls.values()] * 2))


def test_mined_url_rule_blocks_what_shares_its_tokens(spark):
    blocked = [f"http://casino.example.net/es/{i}" for i in range(99)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*blocked, "http://casino.org/x"])],
                                  "page_id long, url string")
    row = judge_urls(pages).where("page_id = 99").first()
    assert (row.rule, row.verdict) == (None, "block") and row.confidence >= 0.9


def test_url_rules_of_long_paths(spark):
    # Made-up addresses that share a path of 50 steps.
    path = "/".join(f"step{i}" for i in range(50))
    rows = [(i, f"http://{'casino' if i % 2 else 'garden'}.org/{path}/{i}", "block" if i % 2 else "allow")
            for i in range(40)] + [(40, f"http://casino.org/{path}", None), (41, f"http://x.org/{path}", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, label_col="label").collect()}
    assert (found[40], found[41]) == ("block", "allow")


def test_url_rules_are_mined_from_labels(spark):
    # Made-up addresses. No explicit rule fits them.
    rows = [(i, f"http://{'casino' if i % 2 else 'garden'}.org/{i}", "block" if i % 2 else "allow")
            for i in range(100)]
    rows += [(i, f"http://casino.org/{i}", None) for i in range(100, 300)]
    rows += [(300, "http://garden.org/300", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, label_col="label").collect()}
    assert {found[i] for i in range(100, 300)} == {"block"} and found[300] == "allow"


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("marketlens.llm.vector_search.BLOCK_ROWS", 300)
    monkeypatch.setattr("marketlens.llm.vector_search.LEAF", 16)
    draw = np.random.default_rng(5)
    data = np.round(draw.normal(size=(900, 6)), 1)
    data[400:450] = data[0]  # ties
    rows = [(i, x.tolist(), 1) for i, x in enumerate(data)]
    odd = [(1000, None, 1), (1050, [1.0, None], 1), (1100, [math.nan] * 6, 1), rows[50], rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    whole, expected = np.floor(data * 256), []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert values(top_inner_products(vectors), "*") == sorted(expected, key=repr)


def test_vector_search_broadcasts_no_queries(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(60)],
                                    "vec_id long, embedding array<float>")
    found = top_inner_products(vectors)
    assert len(found.collect()) == 10
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    docs = make_docs(spark, [])
    model = vocabulary("piece_bpe_32k.model")
    manifest = write_token_files(docs, scratch_path(spark, "none", unique=True),
                                 vocabulary("byte_bpe_50k.json"), 50_257)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (exact_duplicates(docs), distinct_documents(docs), similar_documents(docs),
                  read_token_files(manifest), scan_licenses(docs), encode_pieces(docs, model),
                  pack_documents(docs, vocabulary("word_bpe_49k.json")), extract_text(pages),
                  judge_urls(pages), top_inner_products(vectors),
                  identify_languages(docs, fit_languages(docs))):
        assert found.count() == 0
