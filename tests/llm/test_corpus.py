"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vistaspark.llm import (
    decontaminate,
    id_planes,
    language_model,
    line_quality,
    main_text,
    packing,
    pieces,
    quality_rules,
    secret_links,
    shards,
    similar_sets,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = "the of and on re in er th ing tion ea st wh ou sh".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS, k=rng.choice((1, 1, 2, 3)))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made-up texts: ordinary prose, copies, near copies, nulls, white space and one very long text."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 8, 30, 60, 200, 400)]
    near = [" ".join(w if rng.random() > share else "x" + w for w in base[4].split()) for share in (0.005, 0.01, 0.02, 0.1)]
    joined = base[2] + "\n" + base[3] + "\n\n" + base[2]
    return [*base, *base[:5], *near, joined, None, "", " \t\n ", "a", "É é ß 漢字\x0b#*|", prose(rng, 20000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that an operator might itself use stand beside the text."""
    rows = [(k, t, "kept", 1, "key") for k, t in enumerate(odd_texts())]
    rows.append((3, rows[3][1], None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, size int, key string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_rule_measures(docs, empty):
    found = quality_rules.rule_ledger(docs)
    assert found.count() == docs.count()
    for k, row in by_id(found).items():
        text = odd_texts()[k] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
    kept = quality_rules.keep_passing(docs, "v1")
    assert kept.columns == docs.columns
    ledger = quality_rules.apply_policy(found, "v1")
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in ledger.where("kept").select("doc_id").collect())
    assert quality_rules.rule_ledger(empty).count() == 0


@pytest.mark.parametrize("step", [lambda docs: quality_rules.keep_passing(docs, "v1"), secret_links.mask_secrets])
def test_steps_on_whole_rows_get_a_few_megabytes_at_a_time(spark, step):
    session = spark.newSession()
    docs = session.range(0, 200, numPartitions=1).selectExpr("id AS doc_id", "repeat('made up ', 12500) AS text")
    step(docs)
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts)), "long")
    sizes = [r[0] for r in docs.select(size("text")).collect()]
    assert len(sizes) == 200 and max(sizes) < 5 << 20


def test_rule_ablations(docs):
    ledger = quality_rules.rule_ledger(docs).collect()
    found = {(r["policy"], r["rule"]): (r["failing"], r["rejected_by_it_alone"]) for r in quality_rules.ablations(quality_rules.rule_ledger(docs)).collect()}
    for policy, rules in quality_rules.POLICIES.items():
        for rule in rules:
            bit, bits = quality_rules.mask((rule,)), quality_rules.mask(rules)
            assert found[policy, rule] == (sum(bool(r["failed"] & bit) for r in ledger), sum(r["failed"] & bits == bit for r in ledger))


def test_similar_groups_equal_all_pairs(docs, empty):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = lower(text)
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = similar_sets.similar_groups(docs)
    assert found.count() == docs.count()
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in by_id(found).items()} == {
        k: (len(s), label[k]) for k, s in enumerate(sets)
    }
    assert similar_sets.similar_groups(empty).count() == 0
    links, nodes = similar_sets.similar_links(docs)
    first = [min(j for j, other in enumerate(sets) if other == own) for own in sets]
    assert {(r["doc_id"], r["node"]) for r in nodes.collect()} == {(k, first[k]) for k, own in enumerate(sets) if own}
    linked = {(i, j) for i in set(first) for j in set(first) if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert sorted(tuple(r) for r in links.collect()) == sorted(linked) != []


@pytest.mark.parametrize("small", [0, 6, 20, 60])
def test_similar_sets_share_a_signature(small):
    rng = np.random.default_rng(small)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, rng.integers(2, 60)).astype(np.uint64))
        b = np.unique(np.r_[a[rng.random(len(a)) > 0.08], rng.integers(0, 2**63, rng.integers(0, 4)).astype(np.uint64)])
        if not len(b):
            continue
        both = len(np.intersect1d(a, b))
        if 100 * both >= 85 * (len(a) + len(b) - both) and not np.array_equal(a, b):
            counts = rng.integers(0, 9, 64).astype(np.uint32)
            a, b = sorted((similar_sets.rarest_first(s, counts) for s in (a, b)), key=len)
            (x, early), (y, _) = (similar_sets.signatures(s, 85, small) for s in (a, b))
            assert len(np.intersect1d(x[early], y))


def test_contained_items(spark, docs, empty):
    long_text = odd_texts()[-1].split()
    items = [" ".join(long_text[900:940]), " ".join(long_text[50:53]), "not in any of them at all", "", None, odd_texts()[3].upper()]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = set()
    for k, text in enumerate(odd_texts()):
        words = lower(text)
        for i, item in enumerate(items):
            own = lower(item)
            n = min(5, len(own))
            shingles = {tuple(own[j : j + n]) for j in range(len(own) - n + 1)} if own else set()
            there = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)}
            if shingles and 100 * len(shingles & there) >= 80 * len(shingles):
                want.add((k, i))
    found = decontaminate.find_contaminated(docs, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert len(want) > 3
    assert decontaminate.find_contaminated(docs, table.where("false")).count() == 0
    assert decontaminate.find_contaminated(empty, table).count() == 0


def test_secrets():
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"  # made up for the test
    access = "AKIA" + "ABCDEFGH12345678"  # made up for the test
    alone, linked = secret_links.find_secrets(f"see {key} here")
    assert (alone, linked) == ([], [])
    strong, linked = secret_links.find_secrets(f"é {access} and then {key}")
    assert strong == [(2, 22, "access")] and [s[2] for s in linked] == ["key"]
    far = secret_links.find_secrets(f"{access} {'x ' * 200}{key}")
    assert far[1] == []
    # A short value is dropped, and what it covers is not searched again. Made up for the test.
    assert secret_links.find_secrets("secret=token:abcdef")[0] == []
    assert secret_links.find_secrets('API_KEY": "abcdef" ' + "0a" * 12)[0] == [(0, 17, "assign"), (19, 43, "hex")]


def test_secret_table(docs, empty):
    found = by_id(secret_links.scan_secrets(docs))
    assert found[11]["base_sha256"] == hashlib.sha256(b"").hexdigest() and found[11]["spans"] == ""
    assert secret_links.scan_secrets(docs).count() == docs.count()
    assert secret_links.scan_secrets(empty).count() == 0
    masked = secret_links.mask_secrets(docs)
    assert masked.columns == docs.columns and by_id(masked)[5]["text"] == odd_texts()[5]


def test_best_fit_decreasing():
    rng = random.Random(1)
    sizes = [rng.randint(0, 1000) for _ in range(400)]
    rooms: list[int] = []
    want = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            rooms.append(1500)
        b = min(fits)[1] if fits else len(rooms) - 1
        rooms[b] -= sizes[i]
        want[i] = b
    assert packing.pack(sizes, 1500) == want
    with pytest.raises(ValueError, match="capacity"):
        packing.pack([5], 4)


def test_shards(spark, docs, empty):
    rows = shards.deal_into_shards(docs, 3).collect()
    texts = odd_texts()
    assert len(rows) == docs.count()
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert shards.deal_into_shards(empty, 3).count() == 0
    rng = random.Random(2)
    many = [(i, "same text" * 9 if i % 3 == 0 else prose(rng, rng.randint(1, 60))) for i in range(6000)]
    dealt = shards.deal_into_shards(spark.createDataFrame(many, "doc_id long, text string"), 8).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in dealt]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_pieces(docs, empty):
    found = pieces.encode_pieces(docs, pieces.read_model())
    assert found.count() == docs.count() == found.where("restored").count()
    assert by_id(found)[16]["n_pieces"] == 0
    assert pieces.encode_pieces(empty, pieces.read_model()).count() == 0


def test_pieces_equal_the_ids_of_the_library():
    from sentencepiece import SentencePieceProcessor

    encoder = pieces.PieceEncoder(pieces.read_model())
    library = SentencePieceProcessor(model_proto=pieces.read_model())
    assert encoder.words_apart
    # Made up for the test: signs with and without pieces, runs of one sign and all kinds of white space.
    parts = ["a", "e", "th", "ing", "the", "é", "日", "🙂", " ", "  ", "\n", "\t", ".", "²", "_", "0", "-----", "====", "://"]
    dice = random.Random(6)
    rows = ["".join(dice.choices(parts, k=dice.choice([1, 3, 10, 400]))) for _ in range(1000)]
    for text, ids in zip(rows, library.encode(rows, num_threads=1), strict=True):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == ids
        # Word by word or in one search, where ids are given out as soon as all paths meet.
        assert encoder.search(pieces.SPACE + text.replace(" ", pieces.SPACE)) == ids


def test_piece_scores_are_highest():
    encoder = pieces.PieceEncoder(pieces.read_model(), merges=False)
    score = {i: s for i, s in encoder.pieces.values()}
    rng = random.Random(3)
    for n in (1, 5, 40, 700):
        text = "".join(rng.choice("abcdeth▁ringon") for _ in range(n))
        best = [0.0] + [-math.inf] * n
        for i in range(n):
            for j in range(i + 1, min(n, i + encoder.longest) + 1):
                if text[i:j] in encoder.pieces:
                    best[j] = max(best[j], best[i] + encoder.pieces[text[i:j]][1])
        assert sum(score[i] for i in encoder.search(text)) == pytest.approx(best[-1])


def test_token_ids(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    tokenizer = id_planes.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    id_planes.write_ids(docs, tokenizer, f"{scratch}/ids")
    at = 0
    for r in sorted(id_planes.read_digests(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"]):
        ids = [*plain.encode(odd_texts()[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    id_planes.write_ids(empty, tokenizer, f"{scratch}/none")
    assert id_planes.read_digests(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 1000, 65536])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert n == 0 or np.array_equal(id_planes.from_planes(id_planes.to_planes(ids, bits), n, bits), ids)


def test_likelihood_counts(docs, empty):
    found = language_model.score_likelihood(docs)
    assert found.count() == docs.count()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    training = [lower(t) + ["\n"] for k, t in rows if zlib.crc32(str(k).encode()) % 10]
    count = Counter(w for words in training for w in words)
    total = sum(count.values())
    for k, row in by_id(found).items():
        words = lower(odd_texts()[k]) + ["\n"]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in count for w in words), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    assert language_model.score_likelihood(empty).count() == 0


def test_class_model_beats_single_words(spark):
    """Two made-up languages: what came before tells which words follow."""
    rng = random.Random(4)
    kinds = ([f"{a}{b}ing" for a in "bdfg" for b in "aeiou"], [f"{a}{b}eux" for a in "klmn" for b in "aeiou"])
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60))) for i in range(400)]
    found = language_model.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert len(found) > 10 and all(r["score"] > r["base_score"] for r in found)


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    gain, stay = rng.normal(size=7), np.array([0.7, 0.3])
    first = np.array([0, 4, 5, 7])
    good, _ = line_quality.marginals(gain, stay, first)
    for a, b in zip(first[:-1], first[1:], strict=True):
        weight = np.zeros((b - a, 2))
        for states in np.ndindex(*(2,) * (b - a)):
            w = math.exp(sum(gain[a + i] for i, s in enumerate(states) if s) + sum(stay[s] for s, t in zip(states, states[1:], strict=False) if s == t))
            for i, s in enumerate(states):
                weight[i, s] += w
        assert good[a:b] == pytest.approx(weight[:, 1] / weight.sum(axis=1))


def test_quality_scores(spark, docs, empty):
    rng = random.Random(6)
    good = [prose(rng, 60) + "\n" + prose(rng, 40) for _ in range(150)]
    bad = ["\n".join(w.upper() + "!! ###" for w in prose(rng, 40).split()) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    field = line_quality.fit_quality(table, labels.where("doc_id % 3 != 0"))
    found = by_id(line_quality.score_quality(table, field))
    assert all((found[i]["score"] > 0.7) == (i < 150) for i in range(0, 300, 3))
    scored = line_quality.score_quality(docs, field)
    assert scored.count() == docs.count() == scored.where("score BETWEEN 0 AND 1").count()
    assert line_quality.score_quality(empty, field).count() == 0
    unlabelled = line_quality.fit_quality(table, labels.where("false"))
    assert {r["score"] for r in line_quality.score_quality(table, unlabelled).collect()} == {0.5}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class=home>
<header><a href=/>Site</a></header><nav><ul><li><a href="/a">One</a></ul></nav><!-- x --><div class="cookie-notice">We use cookies</div>
<div class="post-%d"><h1>Head &amp; line</h1><p>First <b>bo</b>ld   text &lt;x&gt;.<p>Second one<br>goes on.<div class="ad">Buy</div>
<form>Mail <input></form></div><div id="comments"><p>A very long comment that goes on and on and on and on and on.</div>
<aside>More</aside><footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    want = "Head & line First bold text <x>. Second one goes on."
    short = '<div class="post-7"><p>Hi</div><div class="teasers"><p>Longer text about something else that is new</div>'
    rows = [(k, "http://h.example/" + str(k), PAGE % k) for k in range(5)]
    rows += [(5, "http://h.example/s", short), (6, None, None), (7, "x", ""), (8, "http://o.example", "plain < text"), (8, None, "<p>a")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS path", "2 AS host")
    found = main_text.extract_pages(table).collect()
    assert len(found) == len(rows)
    text = {(r["page_id"], r["url"]): r["text"] for r in found}
    assert all(text[k, rows[k][1]] == want for k in range(5))
    assert text[5, "http://h.example/s"] == "Hi"  # the host's other pages say where its text is
    assert (text[6, None], text[7, "x"], text[8, "http://o.example"], text[8, None]) == ("", "", "plain < text", "a")
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert main_text.extract_pages(table.where("false")).count() == 0


@pytest.mark.parametrize("layout", ['class="content-sidebar-wrap"', 'class="page has-sidebar"', 'id="comments-open"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_layouts_named_after_furniture_keep_the_article(layout, tag):
    page = f"""<div {layout}><{tag}><h1>Title</h1><p>Short text.</{tag}><div class="sidebar">Some links</div>
    <div id="comments"><p>{"A comment that is longer than the text. " * 9}</div></div><div class="related">Other texts</div>"""
    assert main_text.extract(page, None) == "Title Short text."
    assert main_text.extract('<div class="ad">Buy this and that</div><article><p>Text</article>', None) == "Text"


@pytest.mark.parametrize("tag", ["article", "main", 'div class="post"'])
def test_all_parts_of_an_article_are_kept(tag):
    body = "Long text. " * 20
    page = f"""<div>About us</div><{tag}><div class="lead">First part.</div><div class="body">{body}</div></{tag.split()[0]}>"""
    path, _ = main_text.best_container(main_text.read_blocks(page))
    assert path.endswith("div.body")
    assert main_text.extract(page, path) == main_text.extract(page, None) == f"First part. {body.strip()}"


@pytest.mark.parametrize(
    "part, text",
    [
        ("<p title=it's>Second one, don't lose it.</p>", "Second one, don't lose it."),
        ("<p>See <a href=/o'hara>this</a> and that's all.</p><p>End.</p>", "See this and that's all. End."),
        ("<p title='a > b' lang=\"x>y\">Quoted</p>", "Quoted"),
        ("<p>2 <3 and x <y </p>", "2 <3 and x"),
        ("<p>a</p><p hidden>No.<p>b</p><p style='display: none'>No.</p><p>c</p>", "a b c"),
        ("<ul><li>a<li hidden>No.<li>b</ul><p>c <span aria-hidden=true>No <span>no</span> no</span>d</p>", "a b c d"),
        ('<div class="related-work"><p>Others did this before, as <a href="/x">they</a> said.</p></div>', "Others did this before, as they said."),
        ('<div class="related"><a href="/x">Another article</a></div><p>End.</p>', "End."),
        ("<svg/>After <svg><text>No.</text></svg>it", "After it"),
        ("<!-->a<!-- No. > -->b<!doctype x>c", "abc"),
    ],
)
def test_faulty_pages_keep_their_text(part, text):
    page = f"<body><nav>Menu</nav><article><h1>Title</h1><p>{'First words. ' * 9}</p>{part}</article>"
    assert main_text.extract(page, None) == f"Title {('First words. ' * 9).strip()} {text}"


@pytest.mark.parametrize("part", ["x <y ", "<a ", "<a b=\"", "<a b='>\" ", "<!-", "<p title=x'>", "</", "<svg>", "<a <b c=\">\" "])
def test_faulty_pages_take_time_in_proportion(part):
    began = time.process_time()
    main_text.extract("<p>Text" + part * (1_000_000 // len(part)), None)
    main_text.extract("<p>Text" + part * (1_000_000 // len(part)) + "<p>", None)
    assert time.process_time() - began < 20


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert 0 < result.count() < docs.count()
    assert result.where("NOT restored").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns


def test_pipeline_drops_near_copies(spark, sf0001):
    import corpus_pipeline

    words = [f"w{k}" for k in range(50)]
    changed = [*words[:25], "other", *words[26:]]  # shares 41 of 51 runs of five words, and 43 of 51 of four
    twice = [*words[:15], "other", *words[16:35], "other", *words[36:]]
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate((words, changed, twice))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_distinct(spark, table, sf0001).collect()) == [0, 2]


def test_long_words_are_not_cut():
    from vistaspark.llm import words

    texts = ["x" * (3 << 20) + " y", "Y", "", "ÀX à"]
    found = words.find_words(pa.array(texts), fold_case=True)
    assert np.diff(found.first).tolist() == [2, 1, 0, 2]
    assert found.hashes[1] == found.hashes[2]


def test_words_encoded_apart_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    tokenizer = id_planes.read_tokenizer()
    encoder = id_planes.WordEncoder(tokenizer)
    # Made up for the test: all kinds of white space, marks and letters next to each other.
    parts = ["a", "Bc", "é", "œ", "漢", "🙂", " ", "  ", "\n", "\r\n", "\t", "\xa0", " ", "\x85", "\x1c", "¿", "'s", "'", "1", "²", ".", "--", "<|endoftext|>", "<|endof", "text|>"]
    dice = random.Random(3)
    rows = [None, "", *("".join(dice.choices(parts, k=dice.randint(1, 9))) for _ in range(5000))]
    whole = Tokenizer.from_str(tokenizer).encode_batch([t or "" for t in rows], add_special_tokens=False)
    assert encoder.encode(pa.array(rows)) == [np.array(x.ids, np.uint32).tobytes() for x in whole]


def test_folded_sketches_never_show_more_differences_than_sets_have():
    rng = np.random.default_rng(3)
    for n in (0, 1, 700, 5000):
        shared = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        other = np.unique(np.r_[shared[n // 10 :], rng.integers(0, 1 << 63, n // 8 + 1).astype(np.uint64)])
        a, b = similar_sets.bit_sketch(shared), similar_sets.bit_sketch(other)
        for n_words in (similar_sets.SKETCH, min(len(a), len(b))):
            bits = np.bitwise_count(similar_sets.fold_sketch(a, n_words) ^ similar_sets.fold_sketch(b, n_words)).sum()
            assert bits <= len(np.setxor1d(shared, other))
