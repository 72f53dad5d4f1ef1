"""Secrets, quality, language, packing, passages, neighbours and page text on small made-up rows."""

import os
import random
import re
import string
import time

import numpy as np
import pytest

from lexicount.llm import html_text, language, neighbours, packing, passages, quality, secrets
from lexicount.llm.byte_bpe import read_vocabulary

SCHEMA = "doc_id long, text string, score string, lang string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "xx") for i, t in texts], SCHEMA)


def test_secrets_are_found_and_redacted(spark):
    # Credentials made up for this test.
    key, digits = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    docs = frame(spark, [(1, f"é Token = 'abcdefgh1' {key} x"), (2, f"{digits} token=short"), (3, None), (4, "")])
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [tuple(s) for s in found[1].spans] == [(2, 0, 20), (22, 1, 42)]
    assert (found[2].n_assign, found[2].n_hex, found[3].n_assign, len(found[4].spans)) == (0, 1, 0, 0)
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean == {1: "é [secret]' [secret] x", 2: "[secret] token=short", 3: None, 4: ""}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_one_random_key_among_many_slugs(spark):
    # Keys and slugs made up for this test.
    rng = random.Random(3)
    words = "the best of new york city travel guide for summer Review iPhone XML report index page how to make bread kitchen".split()
    slugs = ["-".join([*rng.choices(words, k=rng.randint(5, 9)), str(rng.randint(1, 99999))]) for _ in range(10_000)]
    slugs += [f"/{rng.randint(1990, 2030)}/{rng.randint(10, 12)}/{'_'.join(rng.choices(words, k=6))}" for _ in range(10_000)]
    other = "zdjecia krzywej wiezy przepisy kuchni ogrod przy zhongguo xinwen zhengzhi qiche xuexi jingji quelques questions jardin".split()
    slugs += ["".join([*rng.choices(other, k=5), str(rng.randint(1, 2030))]) for _ in range(10_000)]
    slugs += [s.upper() for s in slugs[:5000]]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=n)) for n in (40, 24)]
    docs = frame(spark, [*enumerate(slugs), (-1, f"see {keys[0]} here"), (-2, f"see {keys[1]} here")])
    found = secrets.find_secrets(docs).where("n_random > 0").collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {-1: [(4, 3, 44)], -2: [(4, 3, 28)]}
    assert {r.text for r in secrets.redact(docs).where("doc_id < 0").collect()} == {"see [secret] here"}


def test_a_key_of_letters_alone_is_found(spark):
    # Keys made up for this test.
    rng = random.Random(9)
    words = "Donaudampfschifffahrtsgesellschaft internationalization pneumonoultramicroscopicsilicovolcanoconiosis getUserAccountSettings".split()
    docs = [(i, " ".join(rng.choices(words, k=3))) for i in range(3000)]
    key = "".join(rng.choices(string.ascii_letters, k=40))
    found = secrets.find_secrets(frame(spark, [*docs, (-1, f"see {key} here")])).where("n_random > 0").collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {-1: [(4, 3, 44)]}


def test_known_secrets_match_plain_expressions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    expected = {}
    for doc_id, text in docs:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        expected[doc_id] = sorted(spans)
    found = secrets.find_secrets(spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans if s.kind < 3] for r in found} == expected and any(expected.values())


def test_long_lists_of_hashes_take_linear_time():
    lines = [f"{i:064x}  file-{i:020}.bin\n" for i in range(40_000)]
    times = []
    for n in (4_000, 40_000):
        text = "".join(lines[:n])
        start = time.process_time()
        known = secrets.known_spans(text)
        secrets.random_candidates(text, known)
        times.append(time.process_time() - start)
    assert len(known) == 40_000 and times[1] < 25 * times[0]


def test_quality_and_language_on_held_out_rows(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in quality.document_quality(spark, sf001).where("held_out").collect() if r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.9
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = language.document_languages(spark, sf001).where("held_out").collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.95


def test_packing_covers_every_token_once(spark):
    docs = frame(spark, [(1, "a b c " * 900), (2, None), (3, ""), (3, ""), (4, "word")])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(docs, read_vocabulary(path)).collect()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0) and len(p.ids) == p.length
        sizes[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sizes.values())


@pytest.mark.parametrize("text", [b"", b" ", b"word", b" ab  cd\te\n", b"a b " * 9 + b"x" * 30 + b" end "])
def test_words_are_hashed_alike_in_any_pieces(monkeypatch, text):
    hashes, starts = passages.word_hashes(text)
    assert [text[s:].split()[0] for s in starts] == text.split()
    for size in (1, 2, 7):
        monkeypatch.setattr(passages, "BYTES_AT_ONCE", size)
        pieces = passages.word_hashes(text)
        assert pieces[0].tolist() == hashes.tolist() and pieces[1].tolist() == starts.tolist()


def test_repeated_passages_against_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = [(i, " ".join(rng.choice(["a", "b"], rng.integers(0, 40)))) for i in range(40)] + [(50, None), (51, "a b " * 9), (51, "a b " * 9)]
    first = {}
    for i, text in sorted(texts, key=lambda t: t[0]):
        words = (text or "").split()
        for k in range(len(words) - 5):
            first.setdefault(tuple(words[k : k + 6]), i)
    expected = []
    for i, text in texts:
        words = (text or "").split()
        gone = {j for k in range(len(words) - 5) if first[tuple(words[k : k + 6])] < i for j in range(k, k + 6)}
        expected.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    found = passages.remove_repeated(frame(spark, texts), window=6).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_neighbours_with_ties_and_unusable_vectors(spark):
    rows = [(50, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [5.0, 0.0]), (7, [0.0, 1.0]), (8, None), (9, [0.0, 0.0]), (10, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 50"), k=2, segments=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (3, 1.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 5, 8, 20):
        vectors = spark.createDataFrame([(i, rng.normal(size=6).tolist()) for i in range(n)], "vec_id long, embedding array<float>")
        found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
        assert [r.rank for r in found] == list(range(1, min(n - 1, 5) + 1))


def test_neighbours_reach_the_recall_of_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").where("size(embedding) = 64").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id): r.score for r in neighbours.embedding_neighbours(spark, f"{data_root}/sf0.1").collect()}
    assert len(rows) > neighbours.COMPARED_WHOLE  # so that segments are skipped
    asked = np.flatnonzero(ids % 50 == 0)
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -2
    best = {(ids[q], ids[v]): scores[i, v] for i, q in enumerate(asked) for v in np.argsort(-scores[i])[:5]}
    assert len(found) == len(best) and len(best.keys() & found.keys()) >= 0.9 * len(best)
    assert all(abs(found[pair] - best[pair]) < 1e-12 for pair in best.keys() & found.keys())


def test_language_needs_a_letter():
    assert [language.has_letter(t) for t in ("½", "12 ²", "Ⅷ ①", "_?", "", None, "ñ", "日", "ª")] == [False] * 6 + [True] * 3


def test_page_text_layout():
    page = "<title>no</title><h1>A &amp; b</h1><p>one<p>two<ul><li>x<li>y</ul><table><tr><td>aa<td>1<tr><td>b<td>2</table><p hidden>no"
    assert html_text.render(html_text.parse(page)) == "A & b\n\none\n\ntwo\n\n- x\n- y\n\naa  1\nb   2"


def page_text(page):
    return html_text.render(html_text.parse(page))


def test_preformatted_text_keeps_its_lines():
    assert page_text("<pre><span>a</span>\n<span>b</span></pre>") == "a\nb"
    assert page_text("x<pre>\r\n  <b>if</b> a:\r\n\r\n\r\n    b <i>c</i>\n\n</pre>y") == "x\n\n  if a:\n\n\n    b c\n\ny"
    assert page_text("<pre><div>a</div><div>b</div>\nc<br><br><br>d</pre>") == "a\nb\n\nc\n\n\nd"
    assert page_text("x<pre>\n\n</pre>y") == "x\n\ny"


def test_table_cells_keep_their_lines():
    article = "<h1>A</h1><p>one<p>two<ul><li>x<li>y</ul><pre>if a:\n    b</pre>"
    assert page_text(f"<table><tr><td>{article}</table>") == page_text(article) == "A\n\none\n\ntwo\n\n- x\n- y\n\nif a:\n    b"
    inner = "<table><tr><td>1<td>2<tr><td>33<td>4</table>"
    assert page_text(f"<table><tr><td>a<br>bcd<td>{inner}<td>z<tr><td>e<td><td>f</table>") == "a    1   2  z\nbcd  33  4\ne           f"
    assert page_text("<table><tr><td><td>a<td><tr><td><td>b<td>c</table>") == "a\nb  c"
    wide = "w" * 50
    assert page_text(f"<table><tr><td>{wide}<td>1<tr><td>b<td>2</table>") == f"{wide}\n{' ' * 42}1\nb{' ' * 41}2"
    many = page_text("<table><tr>" + "".join(f"<td>{i:040}" for i in range(60)) + "</table>").split("\n")
    assert [line.split() for line in many] == [[f"{i:040}" for i in range(60)][k : k + 24] for k in (0, 24, 48)]
    deep = page_text("<table><tr><td>a<td>" * 3000)
    assert deep.split() == ["a"] * 3000 and len(deep) < 3000 * 3 * 21


def test_styles_hide_by_whole_property_names():
    assert page_text('<div style="backface-visibility: hidden">a</div><p style="COLOR:red;Display : none !important">no</p>') == "a"
    assert page_text('<div style="visibility:hidden">no<b style="visibility:visible">yes</b><ul><li>no</ul></div>') == "yes"


def test_first_block_of_an_item_stands_beside_its_mark():
    assert page_text("<ul><li><p>a</p><p>b</p></li><li><div><p>c</p></div><li></li><li>d</ul>") == "- a\n\nb\n\n- c\n\n- \n- d"
    assert page_text("<ol><li value=7>a<li>b<li><ul><li>c</ul></ol>") == "7. a\n8. b\n9. \n  - c"


def test_markup_that_ends_itself():
    assert page_text("a<svg><title/><style/><path d='m0'/></svg>b<math><mi>x</mi></math>") == "abx"
    assert page_text("a<!-- no --!>b<!--!> no -->c<!---->d") == "abcd"
    assert page_text("<select><optgroup><option>one<option>two</select>") == "one\ntwo"


def test_cells_that_span_keep_columns_aligned():
    page = "<table><tr><th rowspan=2>a<th colspan=2>wide head<th>z<tr><td>1<td>2<td>3<tr><td>bbb<td>11<td>22<td>33</table>"
    assert page_text(page) == "a    wide head  z\n     1   2      3\nbbb  11  22     33"
    assert len(page_text("<table><tr>" + "<td colspan=999999999 rowspan=9>a" * 50 + "</table>")) < 10_000


def test_attributes_of_any_length():
    state = "{a>b}" * 40_000
    for quote in "'\"":
        assert page_text(f"a<p data-state={quote}{state}{quote} hidden>no</p><b style='x:y;display:none' id=i>no</b><p title='style=display:none'>b") == "a\n\nb"
    assert page_text("<p title=it's>it's</p><p title=\"x>y</p><p hidden>no") == "it's\n\ny"
    # Made-up markup: quotes that never close must not be followed again and again.
    assert page_text('<a b=">" ' * 100_000 + 'c="').count('"') == 99_999


def test_pages_that_end_in_a_comment_or_tag():
    # Pages cut off on purpose for this test.
    for rest in ("<!-- no <b>no</b> no", "<!-- no", "<p class=x no", "<p data-state='{a>b} no", "<p title='a>b' no", "<!doctype no", "</p no"):
        assert page_text("<p>a</p>b " + rest) == "a\n\nb", rest
    assert page_text("a < b <!-->c<!-- > -->d") == "a < b cd"


def test_wide_cells_are_wrapped_so_that_columns_align():
    words, code = "some words " * 8, "a = " + "b + " * 12 + "c"
    found = page_text(f"<table><tr><td>{words}<td>1<td>x<tr><td>b<td>2<td>{words}<tr><td><pre>{code}</pre><td>3</table>").split("\n")
    line = "some words some words some words some"
    assert found[0] == f"{line:42}1  x" and found[3] == f"{'b':42}2  {words.strip()}"
    assert found[1:3] == ["words some words some words some words", "some words"]
    assert found[4:] == [code, " " * 42 + "3"]
