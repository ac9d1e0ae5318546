"""The corpus operators on small tables with odd rows, against brute force.

All texts, pages and labels here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    attention_model,
    decontamination,
    html_text,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    sharding,
    text_scores,
    tokens,
    url_rules,
    warc,
    words,
)

WORDS = "time river stone garden window paper light north street music winter bread letter silver market " \
        "cloud engine forest island mirror".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", str(pick.randrange(40))]) for _ in range(words))


def changed(text: str, place: int) -> str:
    words = text.split(" ")
    words[place] = "changed"
    return " ".join(words)


LONG = prose(1, 30_000)
ROWS = [
    (1, prose(2, 200)), (2, prose(2, 200)), (3, changed(prose(2, 200), 100)), (4, changed(prose(2, 200), 3)),
    (5, ""), (6, None), (7, " \n\t "), (8, "one two"), (9, "One TWO"), (10, LONG), (11, LONG + " end"), (12, prose(3, 60)),
    (None, prose(2, 200)), (13, prose(4, 90)), (13, prose(4, 90)), (14, "été là  deux\n\nlignes "), (15, prose(5, 2500)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x", 0, 0) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, length int, verdict int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(documents, empty):
    named = {i: shingles(text) for i, text in ROWS if i is not None}
    group = {i: i for i in named}
    for _ in named:
        for a in named:
            for b in named:
                if named[a] and named[b] and 100 * len(named[a] & named[b]) >= 85 * len(named[a] | named[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(documents, 0.85).collect()
    assert len(found) == len(ROWS)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(named[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_repeated_id_keeps_the_links_of_all_its_texts(spark):
    copied, other = prose(70, 200), prose(71, 200)
    rows = [(1, copied), (5, copied), (5, other), (9, changed(other, 100))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(1, 1), (5, 1), (5, 1), (9, 1)]


def test_split_groups_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 3)
    text = prose(8, 300)
    rows = spark.createDataFrame([(i, changed(text, 10 * i)) for i in range(20)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows, 0.8).collect()
    assert {row.component_id for row in found} == {0} and sum(row.kept for row in found) == 1


def test_sketches_estimate_high_similarity():
    pick = np.random.default_rng(3)
    for share in (0.8, 0.9, 0.95):
        both = pick.integers(1, 2**63, 4000, dtype=np.uint64)
        own = round(4000 * (1 / share - 1) / 2)
        sketches = [np.frombuffer(near_duplicates.odd_sketch(near_duplicates.sample_minima(
            np.concatenate([both, pick.integers(1, 2**63, own, dtype=np.uint64)]))), np.uint64) for _ in range(2)]
        apart = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        assert near_duplicates.most_differing_bits(share + 0.12) < apart <= near_duplicates.most_differing_bits(share - 0.12)


def test_subword_ids_equal_the_vocabulary():
    encoder = tokens.subword_encoder()
    import pyarrow as pa

    texts = ["", " ", "a  b", " a", "\n\n a\n b  ", "x y z", "<|endoftext|> <|endoftext|>", "I'm 12 3a", " \n", "a \n b", "é ñ",
             "　 k", "a  b", "a  b", "🙂 🙂🙂", *[text for _, text in ROWS if text]]
    assert all((one == encoder.encode_text(text)).all() and len(one) == len(encoder.encode_text(text))
               for one, text in zip(encoder.encode(pa.array(texts)), texts))


def test_packing_is_gapless_and_whole(documents, empty):
    pieces = packing.pack_documents(documents, capacity=256).toPandas()
    encoder = tokens.subword_encoder()
    lengths = Counter()
    for i, text in ROWS:
        lengths[i or 0] += len(encoder.encode_text(text or "")) + 1
    assert pieces.groupby(pieces.doc_id.fillna(0)).length.sum().to_dict() == dict(lengths)
    assert (pieces[pieces.piece > 0].length == 256).all()
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum().tolist()[:-1]] and one.length.sum() <= 256
    assert packing.pack_documents(empty).count() == 0


def test_plan_matches_large_pieces():
    pick = random.Random(5)
    lengths = Counter(pick.randrange(1, 101) for _ in range(5000))
    plan = packing.plan_sequences(dict(lengths), 100)
    placed = Counter()
    for bins in plan:
        assert bins.gap == 100 - sum(length * pieces for length, pieces in bins.content) >= 0
        assert sum(pieces for length, pieces in bins.content if 3 * length > 100) <= 2
        for length, pieces in bins.content:
            placed[length] += pieces * bins.count
    assert placed == lengths
    assert sum(bins.count for bins in plan) <= 1.1 * sum(length * count for length, count in lengths.items()) / 100


def test_shards_are_even_and_keep_equal_texts_together(spark, empty):
    rows = [(i, prose(i % 700, 20 + i % 90)) for i in range(2000)] + [(5000 + i, "the same text in very many rows") for i in range(3000)]
    dealt = sharding.assign_shards(spark.createDataFrame([*rows, (None, None), (1, "")], "doc_id long, text string"), 8).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == len(rows) + 2 and sizes.max() < 1.03 * sizes.min()
    for _, one in dealt.groupby("shard"):
        assert sorted(one.slot) == list(range(len(one)))
    few = dealt[dealt.groupby("text_crc32").doc_id.transform("size") < 100]
    assert few.groupby("text_crc32").shard.nunique().max() == 1
    assert sharding.assign_shards(empty, 8).count() == 0


def test_rule_ledger_equals_brute_force(spark, documents, empty):
    lines = "a b c\n\na b c\n x\n x\na b c"
    extra = spark.createDataFrame([(99, lines), (98, "# $5 <b> | x"), (97, "x y z x y z")], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(documents.select("doc_id", "text").unionByName(extra))
    texts = dict([*ROWS, (99, lines), (98, "# $5 <b> | x"), (97, "x y z x y z")])
    for row in ledger.collect():
        text = texts[row.doc_id] or ""
        words = [word.decode() for word in text.encode().split()]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        filled = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(filled) - len(set(filled)), len(repeated))
    effect = {row.rule: row for row in quality_rules.policy_ablation(ledger, "base-1").collect()}
    kept = ledger.where(quality_rules.passes("base-1")).count()
    assert effect["few_words"].kept_without == kept + effect["few_words"].only
    assert quality_rules.rule_ledger(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.org/b?c#d", tricky), (2, None, None), (3, "u", ""), (4, "http://b\r\nX: y", "é"), (9, "v", "é"), (None, "w", "é")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    found = {row.metadata.fields.get("page-id"): row for row in warc.read_captures(spark, path).collect()}
    for page, _, html in pages:
        row = found[None if page is None else str(page)]
        payload = (html or "").encode()
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.response.payload_bytes == len(payload) and row.request.head.startswith("GET /")
        whole = page in (1, 2, 4)
        assert row.response.type == ("response" if whole else "revisit")
        assert not whole or bytes(row.response.payload) == payload
    assert found["9"].metadata.fields["revisit-of"] == "4" and found["3"].metadata.fields["revisit-of"] == "2"


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy this very long advert text now, it is really very good.</div>
      <article><h1>Head &amp; more</h1><p><b>First  line<br>goes on<p>Second.<ul><li>one<li>two</ul><form>Name</form></article>
      <section id="comments"><p>A reader's long comment that says a lot of things about the article above.</p></section><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Head & more\nFirst line goes on\nSecond.\none\ntwo"
    assert [html_text.main_text(one) for one in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


def test_an_article_in_several_blocks_is_whole():
    blocks = [[prose(10 * i + j, 60) for j in range(5)] for i in range(3)]
    sections = "".join("<section>" + "".join(f"<p>{text}</p>" for text in block) + "</section>" for block in blocks)
    links = "<div>" + "".join(f"<p><a href=/{i}>Page {i}</a></p>" for i in range(9)) + "</div>"
    page = f"<html><body>{links}<div>{sections}</div>{links}</body></html>"
    assert html_text.main_text(page).split("\n") == [" ".join(text.split()) for block in blocks for text in block]


def test_a_short_link_changes_only_its_own_text():
    blocks = [[prose(10 * i + j, 60) for j in range(2)] for i in range(4)]
    for linked in [(), (7,), (6, 7), (0, 3, 5), range(8)]:
        texts = [text + (" <a href=/x>see</a>" if n in linked else "") for n, text in enumerate(sum(blocks, []))]
        page = "<html><body>" + "".join(f"<div><p>{a}</p><p>{b}</p></div>" for a, b in zip(texts[::2], texts[1::2])) + "</body></html>"
        expected = [" ".join(text.replace("<a href=/x>", "").replace("</a>", "").split()) for text in texts]
        assert html_text.main_text(page).split("\n") == expected


def test_special_tokens_are_encoded_as_the_vocabulary_does():
    import os

    from tokenizers import Tokenizer

    fresh = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    texts = ["a<|endoftext|>b", "<|endoftext|>", "x <|endoftext|> y z", "w y<|endoftext|> <|endoftext|>z q", "z q z", ROWS[0][1]]
    found = tokens.subword_encoder().encode(pa.array(texts))
    assert [one.tolist() for one in found] == [fresh.encode(text, add_special_tokens=False).ids for text in texts]


def test_url_rules(spark):
    urls = ["http://x.NET/a", "https://www.example.net/en/1", "http://example.com/de/", "http://notexample.com/de/", "http://a.org/fr/x?y", "a.net/x", None, ""]
    seen = [(i, f"http://{'win' if i % 3 == 0 else 'ok'}{i % 7}.a.org/{'play' if i % 2 else 'x'}/{i}", i % 3 == 0 and i % 2 == 1) for i in range(2000)]
    labelled = spark.createDataFrame(seen, "page_id long, url string, bad boolean")
    pages = spark.createDataFrame([(-1 - i, url) for i, url in enumerate(urls)], "page_id long, url string").unionByName(labelled.select("page_id", "url"))
    found = {row.page_id: row for row in url_rules.judge_urls(pages, labelled).collect()}
    assert [(found[-1 - i].rule, found[-1 - i].verdict) for i in range(len(urls))] == [
        ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "allow"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow")]
    assert all((found[i].verdict == "block") == bad for i, _, bad in seen)


def test_a_small_bad_site_is_found_among_many_pages(spark, tmp_path):
    # Page i holds document 50000 - i; all 25 documents of one site are bad.
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.concat(
        F.when(F.col("id") < 25, F.lit("http://win.a.org/x/")).otherwise(F.lit("http://ok.a.org/x/")), 50_000 - F.col("id"), F.lit(".html?p=1")).alias("url"))
    labels = spark.range(30_001, 50_001).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") > 49_975).cast("int").alias("toxic"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = url_rules.judged_pages(spark, str(tmp_path)).where("verdict = 'block'").collect()
    assert sorted(row.page_id for row in found) == list(range(25))


def test_passages_are_found_in_whole_texts(spark, documents, empty):
    items = [(1, prose(50, 40)), (2, prose(51, 18)), (3, "three short words"), (4, None)]
    texts = [(100, LONG + " " + items[0][1] + " " + prose(60, 30)), (101, prose(61, 80) + "\n" + items[1][1].upper() + "!! " + prose(62, 9)),
             (102, changed(items[0][1], 39)), (103, items[0][1][:60]), (104, "Three, short: words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    found = {(row.doc_id, row.item_id) for row in decontamination.find_passages(rows, benchmark).collect()}
    assert found == {(100, 1), (101, 2), (102, 1), (104, 3)}
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_fingerprints_within_the_radius_share_a_block():
    pick = random.Random(9)
    for _ in range(500):
        apart = sum(1 << bit for bit in pick.sample(range(64), decontamination.RADIUS))
        borders = decontamination.BLOCK_BORDERS
        assert any((apart >> first & (1 << end - first) - 1).bit_count() <= decontamination.BLOCK_RADIUS for first, end in zip(borders, borders[1:]))


def test_fingerprints_within_the_radius_meet_once(spark):
    pick = random.Random(6)
    pairs = []
    for number in range(200):
        one, bits = pick.getrandbits(64), pick.sample(range(64), pick.randrange(decontamination.RADIUS + 1))
        other = one ^ sum(1 << bit for bit in bits)
        pairs.append((number, *[value - (1 << 64) if value >> 63 else value for value in (one, other)]))
    rows = spark.createDataFrame(pairs, "n long, one long, other long")
    looked_up = rows.select("n", "one", F.inline(decontamination.block_values(F.col("one"))))
    listed = rows.select("n", "other", F.inline(decontamination.neighbour_values(F.col("other"))))
    met = looked_up.join(listed, ["n", "block", "bits"]).where(
        F.col("block") == decontamination.first_near_block(F.col("one").bitwiseXOR(F.col("other"))))
    assert sorted(row.n for row in met.select("n").collect()) == list(range(200))


def test_quality_model_on_held_out_documents(spark, mid_dir, documents, empty):
    rated = spark.read.parquet(f"{mid_dir}/../sf0.1/labels.parquet").select("doc_id", quality_model.label_grade().alias("grade"))
    texts = spark.read.parquet(f"{mid_dir}/../sf0.1/documents.parquet")
    model = quality_model.train_quality_model(texts, rated.where("doc_id % 5 != 0"))
    assert (np.diff(model.thresholds) > 0).all()
    held = quality_model.grade_documents(texts.where("doc_id % 5 = 0"), model).join(rated, "doc_id").toPandas()
    assert ((held.p_good >= 0.5) == (held.grade == 2)).mean() > 0.93
    assert quality_model.grade_documents(documents, model).count() == len(ROWS)
    assert quality_model.grade_documents(empty, quality_model.train_quality_model(empty, rated)).count() == 0


def test_text_scores(documents, empty):
    held = F.col("doc_id") % 4 == 0
    found = text_scores.score_texts(documents, held).toPandas()
    counts: Counter = Counter()
    for i, text in ROWS:
        if i is None or i % 4:
            counts.update([None, *(text or "").encode().lower().split()])
    total = sum(counts.values())
    assert len(found) == len(ROWS) and (found.train_tokens == total).all() and np.isfinite(found.score).all() and (found.score < 0).all()
    texts = dict(ROWS)
    for row in found.dropna(subset="doc_id").itertuples():
        words = [None, *(texts[int(row.doc_id)] or "").encode().lower().split()]
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[word] > 0 for word in words))
        assert row.base_score == pytest.approx(sum(np.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words))
    assert text_scores.score_texts(empty, held).count() == 0


def test_case_and_white_space_do_not_change_a_score(spark, monkeypatch):
    train = text_scores.train
    monkeypatch.setattr(text_scores, "train", lambda windows, counts: train(windows, counts, steps=30))
    rows = [(1, "One river, two rivers"), (3, " one  river,\nTWO\trivers ")]
    rows += [(2 * i, prose(i, 80)) for i in range(1, 20)]
    found = text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 2 == 1)
    one, other = [r.score for r in found.where("held_out").collect()]
    assert one == pytest.approx(other, rel=1e-5)


def test_earlier_places_of_a_context():
    texts = [np.array(text, np.uint16) for text in ([1, 2, 1, 2, 1, 2, 2], [], [2, 1, 2, 1])]
    found = list(attention_model.earlier_places(texts, 0, 2))
    for size, (places, same) in enumerate(found, start=1):
        expected = []
        for text in texts:
            text = [*text.tolist(), 0]
            for place, token in enumerate(text):
                context = text[place - size : place] if place >= size else None
                followed = [text[i] for i in range(size, place) if text[i - size : i] == context]
                expected.append((len(followed), followed.count(token)))
        assert list(zip(places.tolist(), same.tolist())) == expected


def test_the_order_is_stable_for_keys_of_any_size():
    for largest in (5, 1 << 62):
        keys = np.random.default_rng(1).integers(0, 6, 1000) * (largest // 5)
        assert (attention_model.stable_order(keys) == np.argsort(keys, kind="stable")).all()
    assert len(attention_model.stable_order(np.zeros(0, np.int64))) == 0


def test_chances_of_all_next_tokens_add_up_to_one():
    pick = np.random.default_rng(3)
    windows = pick.integers(0, 9, (200, attention_model.WINDOW + 1)).astype(np.int32)
    model = attention_model.train(windows, np.bincount(windows.ravel(), minlength=9), steps=20).model()
    text = np.tile(pick.integers(1, 9, 6), 8).astype(np.uint16)
    for size in (0, 1, 15, 16, 17, 40):
        before = text[:size]
        going_on = model.token_log10([np.append(before, token).astype(np.uint16) for token in range(1, 9)], 0)
        chances = 10 ** going_on.reshape(8, size + 2)[:, size]
        assert chances.sum() + 10 ** model.token_log10([before], 0)[-1] == pytest.approx(1, rel=1e-5)


def test_the_model_learns_from_every_token(spark, monkeypatch):
    train = text_scores.train
    monkeypatch.setattr(text_scores, "train", lambda windows, counts: train(windows, counts, steps=5))
    monkeypatch.setattr(text_scores, "TRAINING_DOCUMENTS", 1)
    texts = [prose(i, 30 * i) for i in range(1, 30)] + ["", None]
    rows = spark.createDataFrame([(i, False, text) for i, text in enumerate(texts)], "id long, held_out boolean, text string").repartition(3)
    encoder = tokens.subword_encoder()
    ids = encoder.encode(pa.array(texts))
    counts = np.bincount(np.concatenate([np.append(one, encoder.end) for one in ids]), minlength=len(encoder.after_space))
    model = text_scores.train_attention(text_scores.encode_texts(rows))
    assert model.emissions[:, 0] == pytest.approx((counts + 1) / (counts.sum() + len(counts)), rel=1e-4)
    assert model.emissions.sum(axis=0, dtype=np.float64) == pytest.approx(1, rel=1e-5)


def test_attention_weights_follow_every_training_text(spark, monkeypatch):
    train = text_scores.train
    monkeypatch.setattr(text_scores, "train", lambda windows, counts: train(windows, counts, steps=5))
    monkeypatch.setattr(text_scores, "TRAINING_DOCUMENTS", 1)
    texts = [prose(i, 60) for i in range(1, 20)]
    rows = text_scores.encode_texts(spark.createDataFrame([(i, False, text) for i, text in enumerate(texts)], "id long, held_out boolean, text string"))
    encoder = tokens.subword_encoder()
    start = text_scores._start(rows, encoder.end, len(encoder.after_space)).model()
    model = text_scores.train_attention(rows)
    met = np.unique(np.concatenate(encoder.encode(pa.array(texts))))
    moved = (model.tables["value"] != start.tables["value"]).any(axis=1)
    assert moved[met].all()
    assert (model.outer[0] != start.outer[0]).any()


def test_learners_are_joined_by_what_they_read():
    pick = np.random.default_rng(5)
    texts = [pick.integers(1, 9, size).astype(np.uint16) for size in (0, 1, 15, 16, 300)]
    start = attention_model.train(np.zeros((0, attention_model.WINDOW + 1), np.int32), np.ones(12))
    learner = attention_model.Learner(start)
    learner.read(texts, 0)
    idle = attention_model.Learner(start)
    joined = attention_model.joined(start, learner.sums() + idle.sums())
    for name, value in learner.descent.network.items():
        met = slice(0, 9) if name == "tokens" else slice(None)
        assert np.allclose(joined.network[name][met], value[met], atol=1e-5)
    assert (joined.network["tokens"][9:] == start.network["tokens"][9:]).all()
    assert learner.explained.sum(axis=1) == pytest.approx(np.bincount(np.concatenate([np.append(text, 0) for text in texts]), minlength=12), rel=1e-4)


def test_plain_words():
    pick = np.random.default_rng(8)
    texts = [None, "", " ", "\n", " É A\x0b\tB  x ", *("".join(pick.choice(list("aB \t\né\x1c"), 9)) for _ in range(500))]
    expected = [re.sub("[A-Z]", lambda found: found[0].lower(), " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for text in texts]
    assert words.plain_words(pa.array(texts)).to_pylist() == expected
    assert words.plain_words(pa.array(texts).slice(4, 90)).to_pylist() == expected[4:94]
    assert words.plain_words(pa.array([], pa.string())).to_pylist() == []


def test_remembered_parts_take_little_memory():
    encoder = tokens.SubwordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    # Made-up words, all different.
    texts = pa.array([" ".join(f"w{n}" for n in range(first, first + 1000)) for first in range(0, 100_000, 1000)])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept / 100_000 < 50


def test_texts_are_encoded_in_small_batches(monkeypatch):
    task = SimpleNamespace(partitionId=lambda: 3)
    monkeypatch.setattr(text_scores, "TaskContext", SimpleNamespace(get=lambda: task))
    count = 2 * text_scores.ENCODED_ROWS + 5
    batch = pa.RecordBatch.from_pydict({"id": list(range(count)), "held_out": [False] * count, "text": [f"river {n}" for n in range(count)]})
    found = list(text_scores._encode(None)([batch]))
    assert [some.num_rows for some in found] == [text_scores.ENCODED_ROWS, text_scores.ENCODED_ROWS, 5]
    whole = pa.Table.from_batches(found)
    assert whole["id"].to_pylist() == list(range(count))
    assert len(set(whole["row"].to_pylist())) == count


def test_rare_words_are_counted_by_the_join(spark, monkeypatch):
    train = text_scores.train
    monkeypatch.setattr(text_scores, "train", lambda windows, counts: train(windows, counts, steps=5))
    rows = spark.createDataFrame([(i, prose(i, 60)) for i in range(1, 30)] + [(30, None)], "doc_id long, text string")
    held = F.col("doc_id") % 3 == 0
    columns = ["doc_id", "n_known", "base_score"]
    all_sent = text_scores.score_texts(rows, held).orderBy("doc_id").toPandas()[columns]
    monkeypatch.setattr(text_scores, "FREQUENT_WORDS", 50)
    joined = text_scores.score_texts(rows, held).orderBy("doc_id").toPandas()[columns]
    assert np.allclose(all_sent, joined)


def test_long_words_have_no_least_probability(spark, monkeypatch):
    train = text_scores.train
    monkeypatch.setattr(text_scores, "train", lambda windows, counts: train(windows, counts, steps=30))
    # Made-up runs of characters without white space, the second twice as long.
    pick = random.Random(4)
    signs = "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(800))
    rows = [(1, signs[:400]), (3, signs)] + [(2 * i, prose(i, 80)) for i in range(1, 20)]
    found = text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 2 == 1)
    scores = {row.doc_id: row.score for row in found.where("held_out").collect()}
    assert scores[1] < -1000
    assert scores[3] / scores[1] == pytest.approx(2, rel=0.1)
