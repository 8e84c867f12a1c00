"""Every corpus operator against a plain restatement of its rule, over small rows with odd cases.

The texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carewatch.llm import (components, decontaminate, langid, linededup, mainhtml, mixing, quality, sharding, simhash,
                           substrings, warc)

WORDS = "the of and stone river light carry morning seven paper glass window over under again never".split()
SCHEMA = "doc_id long, text string, lang string, source string"


def made_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with copies, shared passages, repetition, and odd ones."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "Ü", "a", "x" * 400, "ab " * 200, "é" * 150, "!!! 12 ..."]
    while len(texts) < n:
        own = " ".join(rng.choices(WORDS, k=rng.randint(1, 120)))
        texts.append(rng.choice([own, own, f"{own}\n{passage} {own[:50]}", rng.choice(texts), own.replace(" ", "\n")]))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts(120)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 5 else None, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids, repeated rows and repeated ids."""
    return spark.createDataFrame([(None, None, None, None), (None, "one two", None, None), (1, "one two", "en", "a"),
                                  (1, "one two", "en", "a"), (1, "other words", "en", "a"), (2, None, None, "b")], SCHEMA)


def test_repeated_strings(docs, empty, odd, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        want[i] = (len(data), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest())
    assert sum(w[1] for w in want.values()) > 1000
    assert {r[0]: tuple(r[1:5]) for r in substrings.drop_repeated_strings(docs).collect()} == want
    assert substrings.drop_repeated_strings(empty).count() == 0
    assert substrings.drop_repeated_strings(odd).count() == 6


def test_repeated_rows_keep_one_copy_of_their_strings(spark):
    rng = random.Random(7)
    a, b, c = (" ".join(rng.choices(WORDS, k=60)) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, c), (None, c)]
    found = substrings.drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r["id"] or 9, r["kept_text"]) for r in found)
    assert left == sorted([(1, a), (1, a), (1, b), (2, ""), (9, c), (9, c)])


def test_near_duplicates(docs, empty, odd, texts):
    marks = [simhash.simhash((t or "").encode()) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4) for a in marks]
    found = {r["id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group))
    assert sorted(r[0] for r in simhash.drop_near_duplicates(docs).select("doc_id").collect()) == sorted(set(group))
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.near_duplicate_groups(odd).count() == 6


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, a, "y"), (1, a, "x"), (2, a, "x"), (2, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (None, d, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a, "x"), (2, b, "x"), (None, c, "x"), (None, d, None)])


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)  # so that crowded buckets are compared in blocks
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(20):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for distance in (1, 3, 4, 7):
        root = {v: v for v in signed}
        for _ in range(40):
            root = {a: min(root[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance) for a in signed}
        frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
        found = {r["node"]: r["root"] for r in components.connected_components(simhash.near_links(frame, distance)).collect()}
        assert {v: found.get(v, v) for v in signed} == root


def test_benchmark_hits(spark, docs, empty, odd, texts):
    items = [(1, " ".join(texts[40].split()[:20]) if texts[40] else "river light"), (2, "Stone, RIVER"), (3, None), (4, "?"),
             (5, texts[50]), (None, "glass window"), (2, "again never again")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        words = split(text)
        for at in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[at:at + 13])].add(str(name))
    frame = spark.createDataFrame(items, "item_id long, text string")
    for limit in (100_000, 8):  # one pass and several
        found = {r["doc_id"]: r for r in decontaminate.mark_hits(docs, frame, automaton_words=limit).collect()}
        for i, text in enumerate(texts):
            words, hit, names = split(text), set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) in windows:
                        hit.update(range(at, at + size))
                        names |= windows[tuple(words[at:at + size])]
            got = found[i]
            assert (got["n_words"], sorted(got["hit_words"]), sorted(got["hit_items"])) == (
                len(words), sorted(hit), sorted(names - {"None"}))
    assert decontaminate.decontaminate(docs, frame).columns == docs.columns
    assert decontaminate.mark_hits(empty, frame).count() == 0
    assert decontaminate.decontaminate(odd, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 6


def test_cut_spans():
    assert decontaminate.cut_spans("One, two - three four.", [1, 2]) == "One,  four."
    assert decontaminate.cut_spans(None, []) is None


def test_permutation_and_shards(spark, docs, odd, empty):
    for n in (1, 2, 7, 24, 1000):
        move = sharding.Permutation(n, seed=5)
        moved = [move(x) for x in range(n)]
        assert sorted(moved) == list(range(n))
        assert [move.inverse(y) for y in moved] == list(range(n))
        assert [r[0] for r in spark.range(n).select(move.column(F.col("id"))).collect()] == moved
    order = [F.col("doc_id"), F.xxhash64("text")]
    for frame in (docs, odd, empty):
        rows = sharding.shuffle_into_shards(frame.withColumn("slot", F.lit("old")), order, 7).collect()
        assert len(rows) == frame.count()
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert not rows or len(rows) < 7 or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(docs.repartition(3), order, 7)
    assert sorted(again.select("doc_id", "shard", "slot").collect()) == sorted(
        sharding.shuffle_into_shards(docs, order, 7).select("doc_id", "shard", "slot").collect())


def without_passages(texts):
    """What is left of each text, its number of lines, and how many of them lost text."""
    seen, want = set(), []
    for text in texts:
        lines = text.split("\n") if text is not None else []
        pieces, windows = [], []
        for at, line in enumerate(lines):
            parts = re.split(r"(?:(?<=[.!?…] )|(?<=[。！？]))(?!\Z)", line) if len(line) >= 200 else [line]
            if len(line) >= 200 and len(parts) < 3:
                windows.append((len(pieces), len(parts), ("line", line)))
            pieces += [(at, part, part.strip(" ") if len(parts) > 1 else part) for part in parts]
        same = [p[2] for p in pieces]
        windows += [(at, 3, tuple(same[at:at + 3])) for at in range(len(same) - 2)]
        if 0 < len(same) < 3:
            windows.append((0, len(same), ("text", *same)))
        gone = set()
        for at, count, window in sorted(windows, key=lambda w: w[:2]):
            if window in seen:
                gone.update(range(at, at + count))
            seen.add(window)
        left = defaultdict(str)
        for at, (line, part, _) in enumerate(pieces):
            if at not in gone:
                left[line] += part
        kept = {line for at, (line, *_) in enumerate(pieces) if at not in gone}
        want.append((text if text is None else "\n".join(left[x] for x in sorted(kept)), len(lines),
                     len({pieces[at][0] for at in gone})))
    return want


def passages_left(docs):
    rows = linededup.drop_repeated_passages(docs, long_line=200).select("doc_id", "text", "n_lines", "n_removed").collect()
    return [tuple(r[1:]) for r in sorted(rows, key=lambda r: r[0])]


def test_repeated_passages(docs, empty, odd, texts):
    want = without_passages(texts)
    assert passages_left(docs) == want and any(w[2] for w in want)
    assert linededup.drop_repeated_passages(empty).count() == 0
    assert linededup.drop_repeated_passages(odd).count() == 6


def test_repeated_passages_in_few_lines(spark):
    one, two, three, four, five = (f"{w} " + "river stone light " * 4 + "end. " for w in "One Two Three Four Five".split())
    long = "paper glass " * 20
    texts = ["short\ntext", "short\ntext", "short", one + two + three + four, "Own.\n" + five + two + three + four + "Last.",
             f"a\n{long}\nb\nc", f"d\n{long}\ne\nf", "a\nb\nd"]
    want = without_passages(texts)
    assert [w[0] for w in want] == [*texts[:1], "", *texts[2:4], "Own.\n" + five + "Last.", texts[5], "d\ne\nf", texts[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("covered_key", F.lit("own"))
    assert passages_left(docs) == want
    plain = linededup.drop_repeated_passages(docs)
    assert plain.where("covered_key = 'own'").orderBy("doc_id").select("text").collect() == [
        ("" if text == texts[0] and i else text,) for i, text in enumerate(texts)]


def test_quality_counts(docs, empty, odd, texts):
    ratios = quality.log_ratios(docs, docs.where("doc_id % 2 = 0"))
    for row in quality.judge(docs, ratios).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row[4:10] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                             len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])
    assert quality.judge(empty, quality.log_ratios(empty, empty)).count() == 0
    assert quality.judge(odd, quality.log_ratios(odd, odd)).count() == 6


def test_quality_prefers_the_trusted_kind(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS if i % 4 else ["zq#", "xx*", "|k|", "%%"], k=60))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality.log_ratios(frame, frame.where("doc_id % 4 <> 0 AND doc_id < 100"))
    kept = {r["doc_id"] for r in quality.judge(frame, ratios).where("score >= -0.08").collect()}
    assert kept == {i for i, _ in rows if i % 4}


def test_languages(spark, empty, odd):
    rng = random.Random(4)
    speech = {"en": WORDS, "de": "der die und stein fluss licht tragen morgen sieben papier glas fenster wieder nie".split(),
              "es": "el la que piedra luz llevar mañana siete papel vidrio ventana sobre nunca otra vez".split()}
    rows = [(i, " ".join(rng.choices(speech[lang], k=rng.randint(3, 80))), lang)
            for i in range(600) for lang in [rng.choice(list(speech))]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit(frame.where("doc_id % 3 <> 1"))
    held = langid.identify(frame.where("doc_id % 3 = 1").withColumn("score", F.lit("old")), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)
    strange = spark.createDataFrame([(None,), ("",), ("12 !?",), ("x",)], "text string")
    assert [(r["lang_pred"] == "und", r["rejected"]) for r in langid.identify(strange, model).collect()][:3] == [(True, True)] * 3
    assert langid.identify(empty, langid.fit(empty)).count() == 0
    assert langid.identify(odd, langid.fit(odd)).count() == 6


def test_targets_and_mix(spark, docs, empty, odd):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["a", "a", "a", "b", "c", "d", None]))
            for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(frame).collect()
    names = {i: s for i, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[names[r["id"]]] += r["size"]
        taken[names[r["id"]]] += r["size"] * r["copies"]
        target[names[r["id"]]] = r["target"]
        assert 0 <= r["copies"] <= 3
    order = ["a", "b", "c", "d", None]
    want, free, left = {}, set(order), float(sum(size.values()))
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        want |= {s: 3.0 * size[s] for s in over} if over else share
        left -= sum(3.0 * size[s] for s in over)
        free = free - over if over else set()
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.002 * want[s] for s in order)
    assert sorted(found) == sorted(mixing.mix(frame.repartition(7)).collect())
    assert mixing.mixed_documents(frame).count() == sum(r["copies"] for r in found)
    assert mixing.mix(empty).count() == 0
    assert mixing.mix(odd).count() == 6


def test_sampling_in_several_levels(spark):
    rows = spark.range(3000).select(F.col("id").alias("row_key"), F.lit(None).cast("string").alias("source"),
                                    (F.col("id") % 97 + 1).alias("size"), F.lit(0.3).alias("chance"))
    taken = mixing.balanced_sample(rows, "source", group_rows=100).where("taken = 1").join(rows, "row_key")
    total = rows.agg(F.sum("size")).first()[0]
    count, words = taken.agg(F.count("*"), F.sum("size")).first()
    assert abs(count - 900) <= 3 and abs(words - 0.3 * total) <= 0.005 * total


PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>if (a < b) "</p>"</script></head>
<body class="page sidebar-left"><header><a href="/">Home</a> The site</header>
<nav><ul><li><a href="/a">First</a></li><li><a href="/b">Second</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this long notice look like an article of many words.</div>
<article><header><h1>Stones &amp; rivers</h1></header><p>The <b>first</b>&nbsp;paragraph
 has  some words.<br>And a line.<p>Ok.<div class="ad">Buy this thing today, it is good and it is cheap.</div>
<form><label>Your name</label><input name=n></form><p>Last <a href="/x">linked</a> words&hellip;</p></article>
<aside>More to read elsewhere on this site, with many words in one block.</aside>
<section id="comments"><p>A reader says that this was a very good article to read.</p></section>
<footer>&copy; someone</footer></body></html>"""


def test_main_text(spark, empty):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "", ""), (4, "u", "<p>plain"), (5, "u", "<<>< a"),
                                   (6, "u", "<div><p>Words outside of any article, but enough of them to be one.</div>")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in mainhtml.extract_main_text(pages.withColumn("text", F.lit(1))).collect()}
    assert found[1] == "Stones & rivers The first paragraph has some words. And a line. Ok. Last linked words…"
    assert found[2] == found[3] == ""
    assert found[6] == "Words outside of any article, but enough of them to be one."
    assert mainhtml.extract_main_text(empty.withColumnRenamed("source", "html")).count() == 0


def test_archive_round_trip(spark, monkeypatch):
    long = "<p>" + "ü\r\n\r\n" * 5000
    rows = [(1, "http://www.b.org/x", "same"), (2, "https://a.b.org:8080/?q=1", "same"), (3, None, None), (4, "bad\r\nurl", ""),
            (5, "http://b.org/x", long), (6, "http://b.org/x", "WARC/1.1\r\n\r\n"), (7, "http://[", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages, warc.new_archive(spark), file_records=2, block_entries=2)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    last = {digest(t): i for i, _, t in rows}
    want = {i: (len((t or "").encode()), digest(t), *(("response", None) if last[digest(t)] == i else ("revisit", last[digest(t)])))
            for i, _, t in rows}
    places = []
    for opens in (True, False):  # ranges read in place, and cut from files that Spark reads
        monkeypatch.setattr(warc, "_opens", lambda _: opens)
        places.append(sorted(tuple(r) for r in warc.index_entries(archive.files()).collect()))
        found = archive.captures(with_payload=True).collect()
        assert {r["page_id"]: tuple(r[2:6]) for r in found} == want
        assert {r["page_id"]: bytes(r["payload"]).decode() for r in found if r["payload"] is not None} == {
            i: t or "" for i, _, t in rows if last[digest(t)] == i}
    assert places[0] == places[1] and len(places[0]) == len(rows)
    assert [r["page_id"] for r in archive.lookup("https://b.org/x")] == [1, 5, 6]
    assert archive.lookup("http://b.org/x")[1]["payload"].decode() == long
    assert archive.lookup("http://nowhere.org/") == []
    nothing = warc.write_archive(pages.limit(0), warc.new_archive(spark))
    assert nothing.captures().count() == 0


def test_a_language_of_copies_is_learned(spark):
    """All German rows are copies of one text, and outnumber the others. The texts are made up."""
    rng = random.Random(3)
    german = "der Fluss liegt ruhig unter dem Fenster und niemand spricht über das Wetter"
    rows = [(" ".join(rng.choices(WORDS, k=30)), "en") for _ in range(300)] + [(german, "de")] * 3000
    docs = spark.createDataFrame(rows, "text string, lang string")
    sample = langid.labelled_sample(docs, "text", "lang", 100)
    assert sum(lang == "de" for lang, _, _ in sample) == 1 and 20 < len(sample) < 100
