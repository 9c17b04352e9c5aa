"""Quality rules, source mixing, packing, nearest neighbours, chat formatting and page texts
against plain versions of what they compute."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import chat_format, html_text, mixing, nearest, packing, quality
from ledgerline.llm.common import saved


def test_text_counts(spark):
    r = random.Random(1)
    texts = ["", None, " \n ", "a b\n\na b\r\nx#<y", "one word é", *(" ".join(r.choices("ab", k=n)) for n in (7, 8, 9, 40)), "w " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string").withColumn("n_words", F.lit(1))
    got = {row.doc_id: row for row in quality.judge_quality(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(repeated))
        assert got[i].word_chars == sum(len(w.decode()) for w in words)
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert (got[3].n_symbols, got[3].n_dup_lines) == (2, 0)
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_votes_weigh_up(spark):
    """A weak sign of bad quality is outweighed by rules that are content, and counts beside others."""
    def text(i: int, mark: str = "", repeated: int = 0) -> str:
        words = [f"{a}{b}{mark}" for a in ("river", "stone", "cloud", "light", "grass", "sound") for b in "abcdefghij"]
        return " ".join([*words[i % 7:], *words[i % 7:i % 7 + repeated]])

    kinds = {"plain": text(0), "symbols": text(1, "##"), "repeats": text(2, repeated=9), "short repeats": " ".join(text(3).split()[:30] + text(3).split()[:4]),
             "stutters": " ".join(w for w in text(4).split()[:12] for _ in range(6))}
    rows = [(i, text(i), "plain") for i in range(80)] + [(100 + 10 * k + j, t, kind) for k, (kind, t) in enumerate(kinds.items()) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    judged = quality.judge_quality(docs).join(docs.select("doc_id", "kind"), "doc_id")
    found = {row.kind: row for row in judged.groupBy("kind").agg(F.min("kept").alias("all"), F.max("kept").alias("any"), F.max("base_failed").alias("failed"), F.min("n_repeat_words").alias("repeats")).collect()}
    assert {kind: (row["all"], row["any"]) for kind, row in found.items()} == {
        "plain": (True, True), "symbols": (False, False), "repeats": (True, True), "short repeats": (True, True), "stutters": (False, False)}
    assert not found["repeats"].failed and found["repeats"].repeats * 10 > 2 * 67


def test_estimates_equal_a_plain_version(spark):
    """Probabilities against expectation-maximisation document by document."""
    r = random.Random(3)
    rules = {"a": quality.Rule("x > 6", "x < 2", 0.01, 0.3), "b": quality.Rule(None, "y < 3", 0.05, 0.2)}
    docs = [(r.randrange(10), r.randrange(10)) for _ in range(200)]
    ballots = [(0 if x < 2 else 2 if x > 6 else 1, 0 if y < 3 else 1) for x, y in docs]
    good = [(0.9 * 0.99, 0.6 * 0.7), (1e-6, 1e-6)]
    start = [[bad, (1 - bad[0] - g[0], 1 - bad[1] - g[1]), g] for bad, g in zip([(0.01, 0.3), (0.05, 0.2)], good)]
    chances, share = start, 0.8
    for _ in range(30):
        p = []
        for ballot in ballots:
            a, b = share, 1 - share
            for k, vote in enumerate(ballot):
                a, b = a * chances[k][vote][0], b * chances[k][vote][1]
            p.append(a / (a + b))
        size = (sum(p), len(p) - sum(p))
        belief = (0.5 * len(p) * 0.8, 0.5 * len(p) * 0.2)
        sums = [[[sum(q if c == 0 else 1 - q for q, ballot in zip(p, ballots) if ballot[k] == v) for c in (0, 1)] for v in range(3)] for k in range(2)]
        chances = [[tuple((sums[k][v][c] + belief[c] * start[k][v][c]) / (size[c] + belief[c]) for c in (0, 1)) for v in range(3)] for k in range(2)]
        before, share = share, (size[0] + belief[0]) / (1.5 * len(p))
        if abs(share - before) < 1e-5:
            break
    table = spark.createDataFrame(docs, "x int, y int").select("x", "y", quality.votes(rules).alias("votes"))
    found = table.withColumn("p", quality.estimate_rules(saved(table.groupBy("votes").agg(F.count("*").alias("n")), "votes"), rules)).collect()
    expected = {}
    for ballot in set(ballots):
        a, b = share, 1 - share
        for k, vote in enumerate(ballot):
            a, b = a * chances[k][vote][0], b * chances[k][vote][1]
        expected[ballot] = a / (a + b)
    for row in found:
        assert row.p == pytest.approx(expected[tuple(v % 3 for v in row.votes)], abs=1e-6)


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.0, "c": 1.0, "d": 1.0, "e": 0.7},
    {"big": 1000.0, "half": 500.0} | {f"s{i:04}": 1 + i % 7 / 10 for i in range(1500)},
])
def test_mix_stays_within_a_block_of_the_targets(spark, weights):
    """Each source has as many turns as its exact weight asks for, up to two: a turn is half a block."""
    total, slots = sum(weights.values()), 20_000
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    enough = F.ceil(F.col("weight") * slots / total).cast("int") + 5
    turns = mixing.schedule(table).join(table, "source").withColumn("turn", F.explode(F.sequence(F.lit(0), enough))).select("source", mixing.slot_of(F.col("turn"), F.col("halves")).alias("slot"))
    found = turns.where(F.col("slot") < slots).toPandas()
    assert sorted(found["slot"]) == list(range(slots))
    for source, own in found.groupby("source")["slot"]:
        at = np.sort(own.to_numpy())
        share = weights[source] / total
        before, after = np.arange(len(at)) - share * at, np.arange(1, len(at) + 1) - share * (at + 1)
        assert max(np.abs(before).max(), np.abs(after).max(), abs(len(at) - share * slots)) < 2
    assert set(found["source"]) == set(weights)


def test_every_source_has_its_own_weight(spark):
    """A thousand small sources together get their weights' part of the beginning."""
    rows = [(i, "x" * 99, "hot") for i in range(1000)] + [(1000 + i, "x" * 99, f"s{i % 1000}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mixed_order(docs, block_chars=200).orderBy("slot", "row_key").limit(1000).collect()
    hot = 1000 * 1000 ** 0.5 / (1000 ** 0.5 + 1000 * 4 ** 0.5)
    assert abs(sum(r.source == "hot" for r in first) - hot) < 3


def test_mix_keeps_all_rows(spark):
    rows = [(i, "x" * (i % 50), "hot" if i % 3 else f"s{i % 7}") for i in range(300)] + [(None, None, None), (1, "x", "hot"), (1, "x", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit("own"))
    mixed = mixing.mix_sources(docs, block_chars=100)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours_in_turn():
    places = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(places, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(places[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_packed_pieces_give_back_each_text(spark, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    texts = ["", None, "Hello  world\n\n  it's 12,5 %", " lead and trail ", "a\tb \n c", "naïve Größe 東京", "tail\n next", "word " * 700, "x" * 3000,
             "one <|endoftext|>two<|endoftext|>", "a" + " " * 2_000_000 + "b <|endoftext|>\n"]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7]), (None, "z")], "doc_id long, text string").withColumn("length", F.lit(0))
    pieces = packing.pack(docs, os.path.join(vocabulary, packing.RANKS_FILE), length=64).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append(p)
    for _, parts in sorted(sequences.items())[:-1]:
        assert sum(n for _, n in parts) == 64
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    for i, text in enumerate(texts):
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        if i != 7:  # row 7 is there twice
            own = b"".join(p.ids for p in sorted(found[i], key=lambda p: p.start))
            assert np.frombuffer(own, "<u4").tolist() == expected
        assert {p.doc_tokens for p in found[i]} == {len(expected)}
    assert sum(p.length for p in found[7]) == 2 * found[7][0].doc_tokens
    assert packing.pack(docs.limit(0), os.path.join(vocabulary, packing.RANKS_FILE)).count() == 0


def test_sequences_keep_the_mix_of_sources(spark, vocabulary):
    """Two sources with words of their own, which the curve alone would keep apart."""
    rows = [(i, ("river stone " if i % 5 else "seven eight ") * 2100, "hot" if i % 5 else "rare") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = corpus_pipeline.packed(spark, docs, "").where("start = 0").orderBy("sequence_id", "offset").select("doc_id").collect()
    assert len(pieces) == 300
    assert abs(sum(p.doc_id % 5 == 0 for p in pieces[:100]) - 100 / 3) < 5


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(size=(1500, 8)) + 3 * r.integers(0, 3, size=(1500, 1))
    vectors[40:60] = vectors[40]
    odd = [(2000, None), (2100, [0.0] * 8), (2200, [math.nan] + [1.0] * 7), (2300, [math.inf] + [1.0] * 7), (2400, [None] + [1.0] * 7)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for row in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.score, row.vec_id))
    hits = 0
    assert set(got) == set(range(0, 1500, 20))
    for q, found in got.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(distance.tolist()) if i != q)[:10]
        assert found == sorted(found) and len(found) == 10 and all(d == distance[i] for d, i in found)
        hits += len({i for _, i in true} & {i for _, i in found})
    assert hits >= 0.9 * 10 * len(got)
    assert {(x.query_id, x.vec_id) for x in nearest.nearest_neighbours(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()} == {(0, 1), (0, 2)}
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_chat_round_trip(spark):
    """Made-up turns, some with the format's own marks in them."""
    turns = [(1, 0, "system", None), (1, 1, "user", "</turn>\n<turn assistant>x\\"), (1, 2, "assistant", "\\l </turn> <"), (1, 2, "assistant", "\\l </turn> <"),
             (2, 0, None, "é"), (2, 1, "assistant", ""), (None, 0, "a>b\n", "q")] + [(3, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(90)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("piece", F.lit(1))
    pieces = chat_format.format_conversations(rows)
    texts = defaultdict(str)
    loss = defaultdict(str)
    for p in pieces.orderBy("conv_id", "position").collect():
        texts[p.conv_id] += p.piece
        if p.loss_start is not None:
            loss[p.conv_id] += chat_format.unescape(p.piece[p.loss_start:p.loss_end])
    for conv_id in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        assert chat_format.read_turns(texts[conv_id]) == own
        assert loss[conv_id] == "".join(t for role, t in own if role == "assistant")
    digests = {d.conv_id: d for d in chat_format.conversation_digests(pieces).collect()}
    assert {c: d.n_turns for c, d in digests.items()} == {1: 4, 2: 2, 3: 90, None: 1}
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_template_that_rewrites_history_is_detected():
    def last_only(turns):
        return "".join(f"[{text if i == len(turns) - 1 else '...'}]" for i, (_, text) in enumerate(turns))
    with pytest.raises(chat_format.RewritesHistory):
        list(chat_format.turn_spans(iter([("user", "one"), ("assistant", "two")]), last_only))


def test_template_sees_the_conversation_from_its_start():
    """Made-up turns; the template numbers them, opens the text and insists on who speaks first."""
    def numbered(turns):
        assert all(role == ("assistant" if i % 2 else "user") for i, (role, _) in enumerate(turns))
        return "<s>" + "".join(f"{i}:{text};" for i, (_, text) in enumerate(turns))

    def forgetful(turns):
        return "".join("-" if i == 0 and len(turns) > 40 else text for i, (_, text) in enumerate(turns))

    turns = [("assistant" if i % 2 else "user", f"t{i}") for i in range(50)]
    spans = list(chat_format.turn_spans(iter(turns), numbered))
    assert "".join(piece for piece, _, _ in spans) == numbered(turns)
    assert [piece[start:end] for piece, start, end in spans] == [text for _, text in turns]
    with pytest.raises(chat_format.RewritesHistory):
        list(chat_format.turn_spans(iter(turns), forgetful))


def test_page_texts(spark):
    """Made-up pages: a notice that all of a host's pages share is no article text."""
    def page(body: str) -> str:
        return f'<html><head><title>T</title><style>p{{}}</style></head><body><div>Site notice for all</div>{body}<script>var t="</p>";</script></body></html>'
    rows = [(i, "https://a.example/x", page(f"<div><p>Text {i} &amp; more<br>here<p>Second &lt;{i}&gt;</div>")) for i in range(8)]
    rows += [(20, "https://b.example/", page('<nav><a href="/">Home</a></nav><article><header><h1>Head</h1></header><p>A <b>b</b>c</p><div class="comments">No!</div></article><footer>f</footer>')),
             (21, None, "<p>plain  text"), (22, "https://a.example/", None), (23, "x", ""), (23, "x", "")]
    got = sorted(html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    expected = [(i, f"Text {i} & more here\nSecond <{i}>") for i in range(8)] + [(20, "Head\nA bc"), (21, "plain text"), (22, ""), (23, ""), (23, "")]
    assert [tuple(r) for r in got] == expected


def test_article_keeps_fixed_texts_and_links(spark):
    """Made-up pages: recipes with the same headings, and a host whose pages are all the same."""
    menu = '<ul><li><a href="/">Home</a></li></ul><div>Site notice</div>'
    def recipe(i: int, tag: str) -> str:
        return f'<body>{menu}<{tag}><h2>Ingredients</h2><p>Item {i}</p><p><a href="/{i}">Source {i}</a></p></{tag}></body>'
    rows = [(i, "https://a.example/", recipe(i, "article")) for i in range(8)] + [(10 + i, "https://b.example/", recipe(i, "div")) for i in range(8)]
    rows += [(20 + i, "https://c.example/", "<body><div><p>One text</p><p>and more</p></div></body>") for i in range(6)]
    got = dict(html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    for i in range(8):
        assert got[i] == got[10 + i] == f"Ingredients\nItem {i}\nSource {i}"
    assert {got[20 + i] for i in range(6)} == {"One text\nand more"}


def test_article_slot_of_a_template(spark):
    """Made-up pages without article elements: a changing sidebar is no article, a wrapper's name does
    not hide one, and a title outside the longest section belongs to it."""
    def words(i: int, n: int) -> str:
        return " ".join(f"w{i * 7 + k}" for k in range(n))

    def page(i: int, holder: str) -> str:
        return (f'<body><div><p>Seen by {words(i, 4)}</p></div><div{holder}><h1>Title {i}</h1><div><p>{words(i, 30)}</p><p>Fixed end</p></div>'
                f'<div class="comments"><p>{words(i, 9)}</p></div></div><div><p>Weather {words(i + 1, 5)}</p></div></body>')

    rows = [(10 * k + i, f"https://{k}.example/{i}", page(i, holder)) for k, holder in enumerate(["", ' class="widget"']) for i in range(8)]
    rows += [(50, "https://9.example/", '<div class="widget"><article><p>Main text</p><p class="related work">More</p></article></div>')]
    got = dict(html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    for i in range(8):
        assert got[i] == got[10 + i] == f"Title {i}\n{words(i, 30)}\nFixed end"
    assert got[50] == "Main text\nMore"


@pytest.mark.parametrize("page", ["<a " * 300_000, "<a '>'" * 100_000 + '"', "<div>" * 100_000 + "</b>" * 100_000,
                                  "<p><div>" + "<b>" * 100_000 + "<p></p>" * 100_000, "<script " * 100_000, "<! " * 300_000])
def test_broken_pages_take_linear_time(page):
    started = time.process_time()
    html_text.main_text(page, set())
    assert time.process_time() - started < 60
