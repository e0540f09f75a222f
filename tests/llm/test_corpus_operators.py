"""Corpus operators against plain versions of what they promise, over small
made-up rows with nulls, copies, repeated rows and very long texts."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, prose
from tokenizers import Tokenizer

from ledgerspark.llm import (
    decontamination,
    html_text,
    near_duplicates,
    nearest_neighbours,
    packing,
    repeated_passages,
    secrets,
    token_counts,
    token_files,
    toxicity,
)
from ledgerspark.llm.tokens import tokenizer_path
from ledgerspark.storage import new_work_dir


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def plain_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids + [2]


def crc(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_packing_places_every_token_once(spark):
    texts = odd_texts()
    packed = packing.pack_documents(documents(spark, texts), tokenizer_path(packing.VOCABULARY), keep_ids=True)
    pieces = packed.collect()
    ids = [plain_ids(packing.VOCABULARY, t) for _, t in texts]
    expected = Counter((i, crc(x[s : s + 1024] if s else x[: (len(x) - 1) % 1024 + 1])) for (i, _), x in zip(texts, ids) for s in [0, *range((len(x) - 1) % 1024 + 1, len(x), 1024)])
    assert Counter((p.doc_id, p.ids_crc32) for p in pieces) == expected
    ends = defaultdict(list)
    for p in pieces:
        ends[p.sequence_id].append((p.offset, p.length))
    for places in ends.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert sum(r.n_tokens for r in packing.packed_sequences(packed).collect()) == sum(map(len, ids))


def test_packing_fills_sequences_fullest():
    assert packing.fullest({5: 1, 4: 2, 3: 1}, 8) == {5: 1, 3: 1}
    plan = packing.packing_plan({6: 2, 4: 2, 5: 2, 3: 1}, 10)
    assert max(first + (end - start) // k for _, start, end, k, first, _ in plan) == 4


def test_token_files_round_trip(spark):
    texts = odd_texts()
    path = new_work_dir(spark, "files")
    token_files.write_token_files(documents(spark, texts), path, tokenizer_path(token_files.VOCABULARY))
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    ids = {(i, t): plain_ids(token_files.VOCABULARY, t) for i, t in texts}
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((i, len(ids[i, t]), crc(ids[i, t])) for i, t in texts)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]


def test_token_blocks_decode_from_checkpoints_and_detect_damage():
    ids = (np.random.default_rng(0).zipf(1.3, 150_000) % 40_000).astype("<u4")
    coder = token_files.Coder(*token_files.frequency_table(ids))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    assert (coder.decode(block, 70_001, 140_003) == ids[70_001:140_003]).all()
    with pytest.raises(ValueError):
        coder.decode(block[:5000] + b"\x00\x01" + block[5002:])


def test_toxicity_on_unseen_texts(spark):
    # Invented insults stand in for toxic words.
    insult = lambda k: f"{prose(k, 30)} zorgface{'abc'[k % 3]} {prose(k + 5000, 20)}"
    learnt = [(insult(k), "en", 1) for k in range(60)] + [(prose(k + 900, 50), None, 0) for k in range(120)] + [("x", "en", None), (None, None, 1)]
    labelled = spark.createDataFrame(learnt, "text string, lang string, toxic int")
    texts = [(k, insult(k + 200)) for k in range(20)] + [(k + 100, prose(k + 7000, 60)) for k in range(20)] + [(500, None), (501, "")]
    scored = {r.doc_id: r for r in toxicity.toxicity_scores(documents(spark, texts), labelled).collect()}
    assert sum(scored[k].predicted for k in range(20)) >= 19
    assert sum(scored[k + 100].predicted for k in range(20)) == scored[500].predicted == scored[501].predicted == 0
    kept = toxicity.without_toxic(documents(spark, texts), labelled)
    assert kept.columns == documents(spark, []).columns and 22 <= kept.count() <= 23


def test_copies_leave_room_for_other_texts_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARNT_TOGETHER", 40)
    texts = [(prose(k, 20), "en", k % 2) for k in range(60) for _ in range(30)]
    learnt = toxicity.distinct_texts(spark.createDataFrame(texts, "text string, lang string, toxic int"))
    assert rows(learnt) == sorted(set(texts), key=str)
    portions = list(toxicity._together(learnt.toArrow().to_batches()))
    assert [len(toxic) for _, toxic in portions] == [40, 20] and all(len(t.places) == len(toxic) for t, toxic in portions)


@pytest.mark.parametrize("shared", [13, 4])
def test_contamination_matches_plain_search(spark, shared):
    benchmark = [(1, prose(1, 40)), (2, prose(1, 40)), (3, " ".join(prose(7, 80).split()[20 : 20 + shared])), (None, prose(3, 15)), (4, None), (5, "")]
    texts = odd_texts() + [(11, prose(7, 80).upper())]
    words = lambda t: [w for w in re.split(decontamination.SEPARATORS, (t or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER))) if w]
    items = defaultdict(set)
    for item, text in benchmark:
        w = words(text)
        n = min(13, len(w))
        for p in range(len(w) - n + 1 if n else 0):
            items[tuple(w[p : p + n])].add(item)
    expected = []
    for doc_id, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in items}:
            for p in range(len(w) - n + 1):
                if own := items.get(tuple(w[p : p + n])):
                    hit |= set(range(p, p + n))
                    found |= {str(i) for i in own if i is not None}
        expected.append((doc_id, len(w), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    found = decontamination.benchmark_hits(documents(spark, texts), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert rows(found) == sorted(expected, key=str)


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials for the test.
    key = lambda k: sha256(str(k).encode()).hexdigest()[:40]
    texts = [(k, f'{prose(k, 20)} token = "{key(k)}" {prose(k, 5)}') for k in range(20)]
    texts += [(k + 50, f"{prose(k, 20)} order {10**15 + k * 7919} and file mail{k}.example.com") for k in range(20)] + [(None, "password=a1b2c3d4e5f6"), (90, None)]
    docs = documents(spark, texts)
    found = secrets.secret_findings(docs)
    assert {r.value for r in found.where("is_secret").collect()} == {key(k) for k in range(20)} | {"a1b2c3d4e5f6"}
    masked = secrets.mask_secrets(docs, found)
    assert masked.columns == docs.columns and masked.count() == len(texts)
    assert masked.where("text LIKE '%[SECRET]%'").count() == 21


def test_every_secret_of_compact_text_is_found_whole(spark):
    # Made-up credentials for the test.
    key = lambda k: sha256(str(k).encode()).hexdigest()[:40]
    cases = [
        (f'{{"id":7,"client_secret":"{key(1)}","api_key":"{key(2)}"}}', {key(1), key(2)}),
        (f"https://a.example.com/some/path?access_token={key(3)}&next=/home", {key(3)}),
        ('connect(user="administrator",password="Xk29fh3kd8")', {"Xk29fh3kd8"}),
        ('password="P@ssw0rd!" and so on', {"P@ssw0rd!"}),
        ("password = 'Tr0ub4dor&3xyz'", {"Tr0ub4dor&3xyz"}),
        ("password=Tr0ub4dor&3xyz", {"Tr0ub4dor&3xyz"}),
        ('passwd: "four words  and 1 more"', {"four words  and 1 more"}),
        (f"values={key(4)},{key(5)};{key(6)}", {key(4), key(5), key(6)}),
        (r'{\"token\":\"' + key(7) + r'\"}', {key(7)}),
        (f"token={key(8)}== token={key(8)}==", {key(8) + "=="}),
    ]
    docs = documents(spark, [(k, text) for k, (text, _) in enumerate(cases)])
    found = defaultdict(dict)
    for r in secrets.candidates(docs).collect():
        found[r.doc_id][r.value] = r.occurrences
    for k, (text, expected) in enumerate(cases):
        assert expected <= set(found[k]), (text, found[k])
        assert all(found[k][value] == text.count(value) for value in expected)
    judged = spark.createDataFrame([(k, v, True) for k, (_, values) in enumerate(cases) for v in [*values, *(v[:9] for v in values)]], "doc_id long, value string, is_secret boolean")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, judged).collect()}
    for k, (text, expected) in enumerate(cases):
        for value in expected:
            text = text.replace(value, secrets.MASK)
        assert masked[k] == text


def test_token_counts_match_whole_segmentation(spark):
    scores = {"▁": -3.0, "▁ab": -4.0, "a": -2.0, "b": -2.5, "abc": -5.0, "c": -3.5, "▁abcab": -9.0}

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        options = [(scores[word[:k]] + s, n - 1) for k in range(1, len(word) + 1) if word[:k] in scores for s, n in [best(word[k:])]]
        size = len(word[0].encode())
        s, n = best(word[1:])
        return max(options + [(token_counts.BYTE_SCORE * size + s, n - size)])

    words = {"ab", "abc", "abcab", "abcabcé", "c", "zb", "abab"}
    counter = token_counts.TokenCounter(scores)
    assert counter.count([" ".join(sorted(words)), None, "abc abc"]) == [(7, sum(-best("▁" + w)[1] for w in words)), (0, 0), (2, -2 * best("▁abc")[1])]
    found = token_counts.token_counts(documents(spark, odd_texts()), tokenizer_path(token_counts.VOCABULARY))
    assert Counter((r.doc_id, r.n_words) for r in found.collect()) == Counter((i, len((t or "").split())) for i, t in odd_texts())


def test_near_duplicate_classes(spark):
    docs = documents(spark, odd_texts())
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    by_id = {r.doc_id: r.class_id for r in classes}
    assert len(classes) == len(odd_texts())
    assert by_id[1] == by_id[2] == by_id[3] == 1 and by_id[4] == by_id[5] == 4
    assert len({by_id[i] for i in (1, 4, 6, 7, 8, 9, 10)}) == 7
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 6, 7, None, 8, 9, 10], key=str)


def test_short_near_copies_share_a_class(spark):
    texts = [(10 * n + more, " ".join(prose(n, 20).split()[: n + more])) for n in range(7, 15) for more in (0, 1)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    # Texts of n words have n - 4 k-mers; one more word keeps 4 of 5, but only 3 of 4.
    assert all((classes[10 * n + 1] == 10 * n) == (n >= 8) for n in range(7, 15))


def test_short_near_copies_are_always_found(spark):
    sizes, texts = [(8, 10), (9, 11), (12, 15), (20, 25), (24, 30), (30, 37)], []
    for k in range(6000):
        fewer, more = sizes[k % len(sizes)]
        words = prose(k, more + 4).split()
        texts += [(2 * k, " ".join(words[: fewer + 4])), (2 * k + 1, " ".join(words))]
        assert near_duplicates.similar(*(near_duplicates.kmers(t) for _, t in texts[-2:]))
    classes = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert all(r.class_id == r.doc_id - r.doc_id % 2 for r in classes)


def test_texts_to_learn_from_are_chosen_by_hash(spark):
    texts = [(k, prose(k // 2, 20)) for k in range(200)] + [(300, None), (303, "x" * 60_000), (None, "no id")]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(304)] + [(5, None)], "doc_id long, toxic int")
    chosen, share = toxicity.learnable(documents(spark, texts), labels)
    learnt = {k: t for k, t in texts if t and k is not None and zlib.crc32(str(k).encode()) % 3 != 1}
    assert 303 in learnt and len(learnt) > 100
    assert share == sum(k % 5 == 0 for k in learnt) / len(learnt)
    found = chosen.collect()
    assert len(found) == len({(r.text, r.toxic) for r in found})
    assert {(r.text, r.toxic) for r in found} == {(t, int(k % 5 == 0)) for k, t in learnt.items()}


def test_a_long_text_is_read_in_parts(monkeypatch):
    model = toxicity.TextClassifier(np.arange(toxicity.BUCKETS), np.random.default_rng(1))
    texts = toxicity.LabelledTexts([prose(1, 100), ""])
    word_rows = model.rows(texts.buckets)
    whole = [model._strongest(word_rows, p) for p in texts.places]
    monkeypatch.setattr(toxicity, "READ_TOGETHER", 7)
    for places, (best, begins) in zip(texts.places, whole):
        parted = model._strongest(word_rows, places)
        assert np.allclose(parted[0], best) and (parted[1] == begins).all()


def test_near_copies_are_found_among_texts_with_a_common_passage(spark):
    passage = prose(99, 60)
    texts = [(k, f"{passage} {prose(k + 100, 18)}") for k in range(120)]
    texts += [(1000 + k, f"{passage} {prose(k + 100, 18)} more") for k in range(0, 120, 7)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert classes == {i: i % 1000 for i, _ in texts}


def test_main_text_of_pages(spark):
    page = lambda k, body: f"<html><head><title>t</title></head><body><nav><a href=x>Home page</a></nav><div class='post-{k}'>{body}</div><div class=comments><p>{prose(k, 60)}</p></div><footer>end</footer>"
    pages = [(k, "http://a.example/x", page(k, f"<h1>T{k}</h1><p>{prose(k, 30)} &amp; more<br>text<p>Last <b>one</b>.</p><script>var x='</p>'</script>")) for k in range(5)]
    pages += [(9, "http://a.example/y", page(9, "<p>Short.</p>")), (10, None, None), (11, "", ""), (12, "http://b.example", "plain &lt;text")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: f"T{k}\n{prose(k, 30)} & more text\nLast one." for k in range(5)} | {9: "Short.", 10: "", 11: "", 12: "plain <text"}


@pytest.mark.parametrize("tag", ["<img alt=Bob's src=x>", '<p class="a"">', '<p title="a>', "<a href=/?q='x>", "<p class = 'a>b' id=c'>"])
def test_stray_quotes_end_with_their_tag(tag):
    # Deliberately malformed markup, made up for the test.
    html = f"<article>{tag}<p>First one.</p><p>Second one.</p></article>"
    assert [text for _, text, _ in html_text.text_blocks(html)] == ["First one.", "Second one."]


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "post comments-open", "sidebar-right", "with-menu", "nav-closed"])
def test_layout_classes_keep_the_article(name):
    html = f"<div class='{name}'><nav>Go</nav><p>{prose(1, 30)}</p><div class='sidebar'>Aside</div></div><div class='post-comments'><p>{prose(2, 90)}</p></div><p>End</p>"
    assert [text for _, text, _ in html_text.text_blocks(html)] == [prose(1, 30), "End"]


def test_an_article_keeps_its_own_header():
    html = f"<header>Site</header><article><header class=entry-header><h1>Title</h1></header><p>{prose(1, 30)}</p></article>"
    assert [text for _, text, _ in html_text.text_blocks(html)] == ["Title", prose(1, 30)]


def test_a_form_around_the_page_keeps_its_text():
    html = f"<body><form><div class=site-footer>Foot</div><p>{prose(1, 30)}</p><select><option>{prose(2, 90)}</select></form>"
    assert [text for _, text, _ in html_text.text_blocks(html)] == [prose(1, 30)]


@pytest.mark.parametrize("outer", ["article", "div class=story"])
@pytest.mark.parametrize(
    "body",
    [
        "<h1>T</h1><p>Intro.</p><div class=body><p>{long}</p></div>",
        "<p>Before.</p><ul><li>{long}</li></ul><p>After.</p>",
        "<p>Before.</p><table><tr><td>{long}</td></tr></table><p>After.</p>",
        "<p>Before.</p><blockquote><p>{long}</p></blockquote><p>After.</p>",
        "<section class=a><p>{long}</p></section><section class=b><p>{long}</p></section>",
        "<div><div class=w-1/2><p>{long}</p></div></div><p>After.</p>",
    ],
)
def test_nested_articles_are_kept_whole(outer, body):
    article = body.format(long=prose(1, 200))
    html = f"<body><nav>Go</nav><div><ul><li><a href=x>Other page</a></ul></div><{outer}>{article}</{outer.split()[0]}><footer>End</footer>"
    blocks = html_text.text_blocks(html)
    assert html_text.text_under(blocks, html_text.main_container(blocks)).split() == re.sub("<[^>]*>", " ", article).split()


def page_texts(spark, bodies):
    pages = [(k, "http://a.example", f"<body>{body}</body>") for k, body in enumerate(bodies)]
    return [r.text for r in sorted(html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())]


def test_links_around_blocks_are_links():
    cards = "".join(f"<a href=/{k}><div class=card><h3>{prose(k, 9)}</h3><p>{prose(k + 50, 30)}</p></div></a>" for k in range(6))
    html = f"<body><div class=story><p>{prose(1, 60)}</p></div><div class=tiles>{cards}</div>"
    blocks = html_text.text_blocks(html)
    assert html_text.text_under(blocks, html_text.main_container(blocks)) == prose(1, 60)
    # A link that isn't closed ends with its block.
    blocks = html_text.text_blocks(f"<div><p><a href=x>Go<p>{prose(1, 60)}</p><a href=y>{prose(2, 9)}</a></div>")
    assert [linked for _, _, linked in blocks] == [2, 0, len(prose(2, 9))]


@pytest.mark.parametrize("name", ["commentaires", "kommentare", "reader-feedback", "x7"])
@pytest.mark.parametrize("outer", ["article", "div class=story"])
def test_comments_under_any_name_are_dropped(spark, name, outer):
    # Readers' comments, made up for the test.
    comment = lambda k: f"<div class=e><p><time>{k} May</time></p><p>{prose(k, 25)}</p></div>"
    bodies = [f"<{outer}><p class=author>Ann</p><p><time>1 May</time></p><p>{prose(k, 60)}</p></{outer.split()[0]}><section class={name}>{''.join(comment(10 * k + i) for i in range(k + 1))}</section>" for k in range(4)]
    assert page_texts(spark, bodies) == [f"Ann\n1 May\n{prose(k, 60)}" for k in range(4)]


def test_notices_that_repeat_on_a_host_are_dropped(spark):
    bodies = [f"<div class=story><p>{prose(k, 60)}</p><div class=x7>{prose(99, 12)}</div><div class=more><p>{prose(k + 20, 20)}</p></div></div>" for k in range(4)]
    assert page_texts(spark, bodies) == [f"{prose(k, 60)}\n{prose(k + 20, 20)}" for k in range(4)]
    # Copies of one page don't make its parts notices.
    assert page_texts(spark, bodies[:1] * 4) == [f"{prose(0, 60)}\n{prose(99, 12)}\n{prose(20, 20)}"] * 4


def test_a_page_keeps_what_its_host_usually_lacks(spark):
    page = lambda intro: f"<div class=story>{intro}<div class=body><p>{prose(1, 60)}</p></div></div>"
    pages = [(k, "http://a.example", page("<p>Intro.</p>" if k == 0 else "")) for k in range(4)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: ("Intro.\n" if k == 0 else "") + prose(1, 60) for k in range(4)}


def test_nearest_vectors_recall(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 12)).round(3).tolist()
    table = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(15)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (None, vectors[1]), (2004, [1.0, 2.0])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    queries = {i: np.array(v) for i, v in table if i % 100 == 0}
    found = defaultdict(list)
    for r in sorted(nearest_neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).collect()):
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for i, v in queries.items():
        exact = sorted((float(np.sqrt(((np.array(w) - v) ** 2).sum())), j) for j, w in table if j != i)[:10]
        assert found[i] == sorted(found[i]) and len(found[i]) == 10
        hits += len({j for _, j in exact} & {j for _, j in found[i]})
    assert hits >= 0.95 * 10 * len(queries)


def test_repeats_are_removed_exactly(spark):
    texts = odd_texts() + [(20, prose(8, 34)), (21, prose(8, 34)), (22, "na " * 90), (23, prose(8, 20) + " " + prose(1, 120)[200:500])]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    windows = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(texts, words):
        covered = {p for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        kept = " ".join(x for p, x in enumerate(w) if p not in covered)
        expected.append((doc_id, len(w), len(covered), sha256(kept.encode()).hexdigest()))
    assert rows(repeated_passages.remove_repeats(documents(spark, texts))) == sorted(expected, key=str)


def test_near_copies_are_compared_about_once_each(spark, monkeypatch):
    base, texts, compared = prose(1, 150).split(), [], []
    for k in range(140):
        texts.append((k, " ".join([*base[:k], f"other{k}", *base[k + 1 :]])))
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, rows: compared.append(pairs.count()) or verified(pairs, rows))
    classes = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.class_id for r in classes} == {0} and sum(compared) <= len(texts)


def test_repeated_hashes_return_packed(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMPARED_TOGETHER", 50)
    own = np.random.default_rng(5)
    hashes = {k: own.integers(0, 4000, 30).astype("<u8") for k in range(60)}
    table = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in hashes.items()], "row long, hashes binary")
    found = repeated_passages.repeated(table, sum(map(len, hashes.values())))
    times = Counter(x for v in hashes.values() for x in v.tolist())
    expected = {k: sorted({x for x in v.tolist() if times[x] > 1}) for k, v in hashes.items()}
    assert {r.row: np.frombuffer(r.hashes, "<u8").tolist() for r in found.collect()} == {k: v for k, v in expected.items() if v}
    # A row for each text and group of hashes would grow with the square of the corpus.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 2 and "collect_list" not in plan


def test_empty_tables(spark):
    docs = documents(spark, [])
    empty = lambda schema: spark.createDataFrame([], schema)
    labelled, vectors = empty("text string, lang string, toxic int"), empty("vec_id long, embedding array<float>")
    results = [
        packing.pack_documents(docs, tokenizer_path(packing.VOCABULARY)),
        toxicity.toxicity_scores(docs, labelled),
        decontamination.benchmark_hits(docs, empty("item_id long, text string")),
        secrets.secret_findings(docs),
        token_counts.token_counts(docs, tokenizer_path(token_counts.VOCABULARY)),
        near_duplicates.near_duplicate_classes(docs),
        html_text.main_text(empty("page_id long, url string, html string")),
        nearest_neighbours.nearest(vectors, vectors),
        repeated_passages.remove_repeats(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
