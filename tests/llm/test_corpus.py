"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendframe.llm import (
    decontaminate, fingerprints, fixity, mixing, page_text, sanitise, simhash, substrings, token_shards, toxicity,
)
from spendframe.llm.common import connected_components

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, copy int, fp string"


def table(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, None, None, 7, "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    out = [[word() for _ in range(rng.randint(0, 90))] for _ in range(60)]
    for t in out[::3]:
        t[len(t) // 2 : len(t) // 2] = passage[rng.randint(0, 20) : rng.randint(35, 60)]
    out += [out[0], out[0][:-1] + ["new"], ["same"] * 50, []]
    return [" ".join(t).replace(" a", "\n\ta") for t in out]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, [(3 * i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(1, None, None)])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_repeats_match_brute_force(docs, texts):
    seen, want = set(), {1: (0, "")}
    for i, t in enumerate(texts):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", t), set()
        for a in range(len(words) - 19):
            w = tuple(words[a : a + 20])
            gone |= set(range(a, a + 20)) if w in seen else set()
            seen.add(w)
        want[3 * i] = (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.kept_text) for r in substrings.remove_repeats(docs).collect()}
    assert got == want


def test_repeats_of_rows_without_id_or_repeated(spark, empty):
    long = " ".join(map(str, range(30)))
    rows = table(spark, [(None, long, "a"), (5, long, "a"), (5, long, "a"), (6, long, "a")])
    assert sorted(r.n_removed for r in substrings.remove_repeats(rows).collect()) == [0, 0, 0, 30]
    assert substrings.remove_repeats(empty).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_match_brute_force(docs, texts, empty):
    want = {3 * i: plain_simhash(t) for i, t in enumerate(texts)} | {1: 0}
    group = {i: i for i in want}
    for _ in want:
        group = {i: min(group[j] for j in want if (want[i] ^ want[j]).bit_count() <= 4) for i in want}
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (want[i], group[i]) for i in want}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_trees_lose_no_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3), dtype=np.uint64), axis=1)
    fps = np.unique(np.concatenate((centres[rng.integers(0, 40, 3000)] ^ flips, rng.integers(0, 1 << 63, 2000, dtype=np.uint64))))
    root = np.arange(len(fps))
    near = [np.flatnonzero(np.bitwise_count(fps ^ f) <= 4) for f in fps]
    while True:
        new = np.array([root[n].min() for n in near])
        if (new == root).all():
            break
        root = new
    assert (simhash.Links(fps, 4).root == root).all()


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_segments_are_maximal():
    assert toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_toxicity_learns_and_holds_out(spark, empty):
    rng = random.Random(5)
    word = lambda: "w" + str(rng.randint(0, 300))
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = [word() for _ in range(80)]
        for _ in range(4 * toxic):
            words[rng.randrange(80)] = rng.choice(["blorg", "Snarf!", "grak"])
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = table(spark, rows)
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = toxicity.toxicity(docs, model).where("held_out").collect()
    assert len(got) > 100 and all(r.predicted == (r.doc_id % 5 == 0) for r in got)
    assert {r.doc_id % 5 for r in toxicity.drop_toxic(docs, model).collect()} == {1, 2, 3, 4}
    odd = toxicity.toxicity(table(spark, [(None, None, None), (1, "", "a")]), model).collect()
    assert [(r.predicted, r.segments) for r in odd] == [(0, [])] * 2
    nothing = toxicity.fit(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.toxicity(empty, nothing).count() == 0


def test_wand_finds_what_a_full_scan_finds():
    rng = random.Random(2)
    word = lambda: f"v{int(rng.paretovariate(0.7)) % 500}"
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 30)))) for i in range(300)]
    index = decontaminate.ItemIndex(items, threshold=0.5)
    for _ in range(60):
        words = {word().encode() for _ in range(60)} | set(rng.choice(items)[1].encode().split()[:15])
        want = {}
        for w in words & index.postings.keys():
            for i, x in zip(*index.postings[w][:2], strict=True):
                want[i] = want.get(i, 0) + x
        assert {i for i, _ in index.retrieve(words)} == {i for i, x in want.items() if x >= 0.5 - 1e-9}


def test_contamination(spark, docs, empty):
    item = "Which river runs through the old town of Velm? It is the broad green Ossa."
    fill = " ".join(f"filler{i}" for i in range(200))
    rows = table(spark, [(1, f"{fill} {item} {fill}", "a"), (2, fill, "a"), (3, item.upper(), None), (4, None, None), (None, item, "a"),
                         (5, item.replace("green Ossa", "grey Narn"), "a")])
    question, answer = item.split("? ")
    items = spark.createDataFrame([(9, question, answer), (10, None, None), (11, "", None)], "item_id bigint, text string, answer string")
    got = decontaminate.contamination(rows, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 9), (3, 9), (None, 9)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(rows, items).collect()} == {2, 4, 5}
    assert decontaminate.contamination(rows, items.limit(0)).count() == 0 == decontaminate.contamination(empty, items).count()


def test_near_copy_of_an_item_without_answer_column(spark):
    item = "The broad green Ossa runs through the old town of Velm and on to the sea past nine mills. Er."
    rows = table(spark, [(1, item, "a"), (2, item.replace("Er.", "Sie."), "a"), (3, item[:40], "a")])
    items = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    assert {r.doc_id for r in decontaminate.contamination(rows, items).collect()} == {1, 2}
    assert {r.doc_id for r in decontaminate.drop_contaminated(rows, items).collect()} == {3}


def test_poisson_copies_reach_target_weights(spark, empty):
    docs = table(spark, [(i, "word" * 5, "big" if i % 10 else "small") for i in range(4000)] + [(-1, None, None)])
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}, copy_column="n")
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 2000) < 200 and abs(count["small"] - 2000) < 200 and None not in count
    per = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(sum(x * x for x in per) / 400 - 30) < 4  # mean 5: variance 5
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs, {"big": 1, "small": 1}, copy_column="n").collect()))
    assert mixing.mix_sources(empty).count() == 0 and mixing.mix_sources(docs, copy_column=None).columns == docs.columns


def test_feistel_is_a_permutation():
    for n in (1, 2, 3, 100, 4097):
        out = token_shards.permuted(np.arange(n), n, 5)
        assert sorted(out) == list(range(n))
    assert (token_shards.permuted(np.arange(4097), 4097, 6) != out).any()


def test_token_shards_round_trip(docs, texts, empty):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b" a": 257}
    rows = token_shards.training_order(token_shards.token_sequences(docs, ranks, 16), key=3, shard_rows=10)
    got = sorted(rows.collect(), key=lambda r: r.slot)
    assert [r.slot for r in got] == list(range(len(got))) and all(r.shard * 10 + r.row == r.slot for r in got)
    decoder, ids = token_shards.Tokenizer(ranks).encoding, {}
    for r in sorted(got, key=lambda r: r.piece):
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.tokens, "<u2")[: r.n_tokens].tolist())
    assert all(i[-1] == 258 for i in ids.values())
    assert {k: decoder.decode(i[:-1]) for k, i in ids.items()} == {3 * i: t for i, t in enumerate(texts)} | {1: ""}
    shards = {r.shard: r for r in token_shards.shard_bytes(rows).collect()}
    assert all(shards[r.shard].data[r.row * 32 :][:32] == r.tokens for r in got)
    assert token_shards.training_order(token_shards.token_sequences(empty, ranks)).count() == 0


def test_fingerprints(docs, texts, empty):
    order = sorted([(3 * i, t) for i, t in enumerate(texts)] + [(1, "")], reverse=True)
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}

    def parts(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    for (i, t), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        edited = t[: len(t) - len(t) // 3] + after[: len(t) // 3]
        a, b = parts(t), parts(edited)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(t)
        exact = len(a | b) <= 128  # the sketch then holds all shingles
        assert got[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.2)
        assert got[i].distinct_shingles == len(a)
    assert got[0].fingerprint == got[180].fingerprint and fingerprints.fingerprint_documents(empty).count() == 0


def test_personal_data_and_disclosing_terms(spark, empty):
    # addresses, numbers and names are invented
    rows = [(i, f"note {i} kind words from Zebulon {'abcdefgh'[i]}{i} at zeb@mail.example about topic", "a") for i in range(6)]
    rows += [(20, "Zebulon was here", "a"), (21, "words about a topic, kind note", "a"), (22, None, None), (23, "x" * 50000 + " 1" * 9000, "a")]
    rows += [(i, f"kind words about topic note {i}", "a") for i in range(30, 50)]
    rows += [(60, "card 4111 1111 1111 1111, 4111-1111-1111-1112; ip 10.0.0.255 and 10.0.0.256; call +49 (30) 1234-5678", "a")]
    found = sanitise.find_personal_data(table(spark, rows))
    got = {r.doc_id: r for r in sanitise.span_report(found).collect()}
    at = {k: rows[-1][1].index(v) for k, v in (("ip", "10.0.0.255"), ("phone", "+49"))}
    assert got[60].spans == f"ip:{at['ip']}:{at['ip'] + 10},card:5:24,phone:{at['phone']}:{at['phone'] + 18}"
    assert (got[60].n_card, got[60].n_ip, got[60].n_phone, got[23].n_card) == (1, 1, 1, 0)
    assert got[20].spans == "term:0:7" and got[21].spans == "" and "email" in got[0].spans and "term" in got[0].spans
    texts = {r.doc_id: r.t for r in found.select("doc_id", sanitise.sanitised(found).alias("t")).collect()}
    assert texts[20] == " was here" and "[email]" in texts[0] and texts[60].startswith("card [card], 4111-1111")
    assert sanitise.span_report(sanitise.find_personal_data(empty)).count() == 0


def test_disclosing_terms_far_from_the_value_and_at_the_edges(spark):
    # addresses and names are invented
    far = " ".join(["some plain words"] * 20)
    rows = [(i, f"Zebulon {far} {'abcdefgh'[i] * 4} {far} zeb@mail.example", "a") for i in range(4)]
    rows += [(10 + i, f"{'abcdefgh'[i] * 5} plain words ann@mail.example Anna", "a") for i in range(4)]
    rows += [(20, "Zebulon and Anna", "a")] + [(i, f"some plain words note {i}", "a") for i in range(30, 50)]
    found = {r.doc_id: r.spans for r in sanitise.span_report(sanitise.find_personal_data(table(spark, rows))).collect()}
    assert found[20] == "term:0:7,term:12:16" and found[0].count("term") == found[10].count("term") == 1 and found[30] == ""


def test_fixity_audit(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "é" * (i * 37 % 5000)) for i in range(300)] + [(None, None, None)], "page_id bigint, url string, html string")
    records = fixity.archive_records(pages, per_archive=100)
    from pyspark.sql import functions as F

    replica = records.where("page_id IS NULL OR page_id <> 50").withColumn(
        "record", F.when(F.col("page_id") == 170, F.lit(b"torn")).otherwise(F.col("record"))
    )
    assert fixity.audit(records, records).count() == 0 == fixity.audit(records.limit(0), records.limit(0)).count()
    assert {(r.page_id, r.damage) for r in fixity.audit(records, replica).collect()} == {(50, "missing"), (170, "changed")}
    assert {(r.page_id, r.damage) for r in fixity.audit(replica, records).collect()} == {(50, "extra"), (170, "changed")}


def test_page_texts(spark):
    def page(i, url="http://a.example/x"):
        return (i, url, f"""<!DOCTYPE html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><div class=ad>Buy</div>
            <article><h1>Title&nbsp;{i}</h1><script>if (a<b) "</p>"</script><p>One &amp; <b>two</b>\n three<p>Next {i}
            <div class="stamp">Printed by Velm Press</div><div class="comments"><p>First!</p></div></article><footer>&copy;</footer>""")

    rows = [page(i) for i in range(10)] + [page(99, "http://b.example/"), (100, None, None), (101, "u", "<nav>x</nav>"), (102, "u", "plain\n text")]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[3] == "Title 3\nOne & two three\nNext 3"
    assert got[99].endswith("Next 99\nPrinted by Velm Press")  # one page doesn't show what its site repeats
    assert (got[100], got[101], got[102]) == ("", "", "plain text")


def test_copies_of_an_article_are_not_decoration(spark):
    rows = [(i, "http://c.example/x", f"""<body><div class="ad">Buy {i}</div><{tag} class="post"><p>Story {max(i, 7)} of the day</{tag}>
            <div class="stamp">Printed by Velm Press</div></body>""") for tag in ("article", "div") for i in range(10)]
    for part in (rows[:10], rows[10:]):
        got = page_text.page_texts(spark.createDataFrame(part, "page_id bigint, url string, html string")).collect()
        assert {r.page_id: r.text.split("\n")[0] for r in got} == {i: f"Story {max(i, 7)} of the day" for i in range(10)}


def test_names_do_not_remove_the_article(spark):
    story = "<p>A long story of the old town of Velm and its river</p>"
    pages = [
        f'<body class="has-sidebar"><div class="content">{story}</div><div class="sidebar"><p>Links</p></div>',
        f'<body><div class="layout no-sidebar"><div class="content">{story}</div><div class="share">Send</div></div>',
        f'<body><form id="page"><main class="with-comments w-1/2">{story}<div class="comments">First!</div></main></form>',
        '<body><div class="cookie"><p>We use them</p></div>',
    ]
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: story[3:-4], 1: story[3:-4], 2: story[3:-4], 3: ""}


def test_names_win_and_the_site_tree_removes_more(spark):
    """Comments, adverts, notices and forms go on small and large sites, though they differ from page to page."""
    rows = [(100 * n + i, f"http://{n}.example/", f"""<body><article><p>Story {i} <button>Like {i}</button>goes on</p>
            <div class="notice">Road {i} is closed</div><div class="advert">Buy {i}</div><div class="comments"><p>Reader {i}: first!</p></div>
            <form>Send {i}<select><option>{i}</select></form><div class="plain">Printed by Velm Press</div></article>""")
            for n in (5, 12) for i in range(n)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    printed = {5: "\nPrinted by Velm Press", 12: ""}  # twelve pages show what their site repeats
    assert got == {100 * n + i: f"Story {i} goes on{printed[n]}" for n in (5, 12) for i in range(n)}


def test_broken_pages_take_linear_time(spark):
    html = ["<a " * 400_000, "<p>end" + "<a '" * 300_000, "<div>" * 200_000 + "deep", "x<!-- a > b" + "<!" * 200_000, "<p>a</p><!-- " * 100_000]
    started = time.monotonic()
    found = [page_text.blocks(h)[0] for h in html]
    assert time.monotonic() - started < 30
    assert found[2][0][1] == "deep" and found[3] == [("", "x")] and len(found[4]) == 1
    assert page_text.page_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_long_runs_of_white_space_keep_their_tokens():
    ranks = {bytes([i]): i for i in range(256)} | {b" " * 2**k: 255 + k for k in range(1, 8)} | {b" a": 263}
    tokenizer = token_shards.Tokenizer(ranks)
    for text in ("ab" + " " * 12_000 + "a b", " " * 10_001, "\n" * 11_000 + " a" + " \n" * 9_000 + "!"):
        assert np.concatenate(list(tokenizer.pieces(text))).tolist() == tokenizer.encode(text)[:-1].tolist()
    ids = tokenizer.encode("a" + " " * 1_000_000 + "a")
    back = {i: token for token, i in ranks.items()}
    assert b"".join(back[i] for i in ids[:-1].tolist()) == b"a" + b" " * 1_000_000 + b"a" and ids[-2] == 263


def test_many_numbers_in_one_text(spark):
    many = " ".join(f"{i} a{i}@b.org" for i in range(50_000))
    started = time.monotonic()
    row = sanitise.span_report(sanitise.find_personal_data(table(spark, [(1, many, "a")]))).first()
    assert (row.n_email, row.n_card, row.n_ip) == (50_000, 0, 0) and time.monotonic() - started < 90


def test_mixing_replaces_a_column_of_the_same_name(spark, tmp_path):
    mixed = mixing.mix_sources(table(spark, [(i, "text", "a") for i in range(50)]))
    assert mixed.columns.count("copy") == 1 and mixed.agg(F.min("copy")).first()[0] == 1
    mixed.write.parquet(str(tmp_path / "mixed"))


def test_shard_files_have_a_fixed_stride(spark, docs, tmp_path):
    ranks = {bytes([i]): i for i in range(256)}
    ordered = token_shards.training_order(token_shards.token_sequences(docs, ranks, length=16), shard_rows=32)
    files = {r.shard: r for r in token_shards.write_shards(ordered, f"file://{tmp_path}/shards").collect()}
    assert len(list((tmp_path / "shards").iterdir())) == len(files) > 3
    for r in ordered.collect():
        with open(files[r.shard].path, "rb") as shard:
            shard.seek(r.row * 32)
            assert shard.read(32) == r.tokens
