"""Operator behaviour on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textlens.functions.keywords import parse_keywords, selecting_keywords
from textlens.functions.time import bucket
from textlens.operators import aggregate, records, text, vectors
from textlens.plans import reports
from textlens.plans.reports import ReportSpec


def sentence_rows(spark, texts, user="u"):
    df = spark.createDataFrame([(str(i), user, t) for i, t in enumerate(texts)], "record_id string, user_id string, text string")
    return text.sentences(df, keep=("record_id", "user_id"))


def test_sentences_end_at_marks_and_line_breaks(spark):
    texts = {
        "Left home?! Back by 9.30 ": ["left home?!", "back by 9.30"],
        "v1.2 is out\n\n\rGet\tit　NOW": ["v1.2 is out", "get it now"],
        "...": ["..."], "   ": [], "": [], None: [],
    }
    found: dict[str, list] = {str(i): [] for i in range(len(texts))}
    for r in sentence_rows(spark, texts).orderBy("sent_pos").collect():
        assert r.tokens == r.sentence.split(" ") and r.sent_pos == len(found[r.record_id])
        found[r.record_id].append(r.sentence)
    assert list(found.values()) == list(texts.values())


def test_punctuation_is_split_off(spark):
    wanted = {"rock'n'roll,baby": ["rock'n'roll", ",", "baby"], "well-known :-) (2x)": ["well-known", ":-)", "(", "2x", ")"], "¿qué?": ["¿", "qué", "?"]}
    df = spark.createDataFrame([(t,) for t in wanted], "sentence string")
    assert {r.sentence: r.tokens for r in text.tokenize_punctuation(df).collect()} == wanted


def test_ngrams_are_all_windows(spark):
    lines = [" ".join(f"t{k * k % 7}" for k in range(length)) for length in range(1, 9)]
    rows = sentence_rows(spark, lines).cache()
    for n in (1, 2, 3, 5):
        for stop in ([], ["t0", "t1"]):
            want = set()
            for i, line in enumerate(lines):
                tokens = line.split()
                windows = [(str(i), k, tokens[k : k + n]) for k in range(len(tokens) - n + 1)]
                want |= {(i_, k, " ".join(w)) for i_, k, w in windows if not stop or set(w) - set(stop)}
            found = text.ngrams(rows, n, stop).select("record_id", "pos", "term").collect()
            assert len(found) == len(want) and set(map(tuple, found)) == want


def test_web_noise(spark):
    df = spark.createDataFrame([(t,) for t in ["http://x", "a.b", "50%", "x=1", "^uri", "ok", "h ttp", "🙂"]], "term string")
    assert sorted(r.term for r in text.drop_web_noise(df).collect()) == sorted(["ok", "🙂"])


def test_long_keyword_lists_select_the_same(spark):
    """Lists beyond a few keywords are looked up by one word of each, with the same result."""
    stems = [f"s{k}" for k in range(6)]
    lines = [" ".join(stems[(i * k + k) % 6] for k in range(1, 5)) for i in range(12)]
    listed = [f"{a}{mark}{b}" for a in stems for b in stems for mark in " _"]
    struct = F.struct(F.array_join("tokens", " ").alias("sentence"), "tokens")
    rows = sentence_rows(spark, lines).select("sentence", selecting_keywords(struct, parse_keywords(listed)).alias("found"))
    for r in rows.collect():
        tokens = r.sentence.split()
        want = []
        for i, k in enumerate(parse_keywords(listed)):
            adjacent = k.words in set(zip(tokens, tokens[1:]))
            want += [i] * (adjacent if k.kind == "phrase" else set(k.words) <= set(tokens))
        assert sorted(r.found) == want


def test_collapse_repeats(spark):
    recs = spark.createDataFrame(
        [("1", "u", "i love\ni love cats\ni love cats\nlove it")], "record_id string, user_id string, text string"
    )
    spec = ReportSpec(keywords=["love"], time_division=None, drop_bad=False)
    rows = reports.selected_sentences(reports.prepared_records(recs.withColumn("install_id", F.lit(None).cast("string")), spec), spec)
    assert [r.sentence for r in rows.orderBy("sent_pos").collect()] == ["i love cats", "love it"]


def test_time_buckets(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2014, 10, 1, 12, tzinfo=dt.timezone.utc),), (dt.datetime(2014, 9, 28, 0, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
    )
    got = df.select(*[bucket("ts", d).alias(d) for d in ("days", "weeks", "months", "years")]).collect()
    assert tuple(got[0]) == ("2014-10-01", "2014-09-28", "2014-10", "2014")
    assert got[1]["weeks"] == "2014-09-28"
    with pytest.raises(ValueError):
        bucket("ts", "hours")


def test_normalize_ids(spark):
    from textlens.functions.ids import uuid_from_bytes

    df = spark.createDataFrame([(bytes(range(0xF0, 0x100)),), (bytes(range(16)),), (b"",), (b"12345678",), (None,)], "b binary")
    got = [r[0] for r in df.select(uuid_from_bytes("b")).collect()]
    assert got == ["fffefdfc-fbfa-f9f8-f7f6-f5f4f3f2f1f0", "0f0e0d0c-0b0a-0908-0706-050403020100", None, None, None]


def test_geo_radius_is_a_flat_circle(spark):
    points = [(float(a), float(b)) for a in range(-3, 4) for b in range(-3, 4)]
    places = [((a, b), "de") for a, b in points] + [(None, None)]
    df = spark.createDataFrame([(((p, c)),) for p, c in places], "geo struct<location: struct<latitude: double, longitude: double>, country: string>")
    for centres, radius in (([(1.0, -1.0)], 2.0), ([(-3.0, 3.0), (0.25, 0.25)], 1.5), ([], 9.0)):
        want = sum(any((a - x) ** 2 + (b - y) ** 2 <= radius**2 for x, y in centres) for a, b in points)
        assert records.filter_geo_radius(df, centres, radius).count() == want
    assert records.filter_field_values(df, "geo.country", ["DE"]).count() == records.filter_field_values(df, "geo.country", ["regex:E$"]).count() == 49


def test_min_support_and_freq_users(spark):
    df = spark.createDataFrame([("t", "a"), ("t", None), ("t", None)], "term string, user_id string")
    counted = aggregate.freq_and_users(df, ["term"]).collect()[0]
    assert (counted.freq, counted.users) == (3, 1)
    lim = spark.createDataFrame([("x", 25, 25), ("y", 100, 24)], "term string, freq bigint, users bigint")
    assert [r.term for r in aggregate.min_support(lim, 25, 25).collect()] == ["x"]


def test_rare_keys_travel_once(spark):
    df = spark.createDataFrame([("a b c", "x"), ("a b c", "x"), ("a b c", None), ("b c d", "y")], "term string, user_id string")
    counted = aggregate.freq_and_users(df, ["term"], rare=True)
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, counted.collect())) == [("a b c", 3, 1), ("b c d", 1, 1)]
    written = spark.createDataFrame([("r", "u", "p q r s t", dt.datetime(2016, 3, 1))], "record_id string, user_id string, text string, ts timestamp")
    daily = ReportSpec(analysis="co_occurrence", mode="all", ngrams=4, time_division="days", freq_limit=1, users_limit=1, drop_bad=False)
    phrases = reports.co_occurrence(written, daily)
    assert phrases._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.term for r in phrases.collect()) == ["p q r s", "q r s t"]


def test_rank_by_users_covers_every_rank(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("term"), (F.col("id") % 7).alias("freq"), (F.col("id") % 5).alias("users")).repartition(5)
    ranked = aggregate.rank_by_users(df, ["term"]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))
    first = min(ranked, key=lambda r: r["rank"])
    assert first.users == 4


def test_sentiment_labels(spark):
    vecs = spark.createDataFrame(
        [("good", [1.0, 0.0, 0.0]), ("awful", [0.0, 1.0, 0.0]), ("table", [0.0, 0.0, 1.0])], "word string, vec array<double>"
    )
    rows = sentence_rows(spark, ["good", "awful", "table", "good awful", "-good", "zzz"]).select("record_id", "sent_pos", "tokens")
    labelled = vectors.label_sentences(rows, vecs, concepts={"positive": ["good"], "negative": ["awful"]}, width=3)
    got = {r.record_id: r.label for r in labelled.collect()}
    assert got == {"0": "POSITIVE", "1": "NEGATIVE", "2": "NEUTRAL", "3": "NEGATIVE", "4": "NEUTRAL", "5": "NEUTRAL"}


def test_disambiguation(spark):
    vecs = spark.createDataFrame(
        [("good", [1.0, 0.0, 0.0]), ("awful", [0.0, 1.0, 0.0]), ("table", [0.0, 0.0, 1.0])], "word string, vec array<double>"
    )
    rows = sentence_rows(spark, ["good table", "table", "zzz"]).select("record_id", "sent_pos", "tokens")
    kept = vectors.keep_close_sentences(rows, vecs, ["good"], width=3)
    assert [r.record_id for r in kept.collect()] == ["0"]


def test_embedding_keeps_repeats(spark):
    vecs = spark.createDataFrame([("good", [1.0, 0.0])], "word string, vec array<double>")
    rows = sentence_rows(spark, ["good good zzz", "good good zzz"]).select(F.lit("same").alias("record_id"), "sent_pos", "tokens")
    emb = vectors.embed_sentences(rows, vecs, width=2).collect()
    assert len(emb) == 2 and all(r.n_words == 2 and r.vec == [1.0, 0.0] for r in emb)


def test_vectors_are_neither_broadcast_nor_shuffled_with_rows(spark):
    vecs = spark.createDataFrame([("good", [1.0, 0.0]), ("bad", [0.0, 3.0])], "word string, vec array<double>")
    rows = sentence_rows(spark, ["good -bad zzz", "bad", "?"]).select("record_id", "sent_pos", "tokens")
    embedded, attached = vectors.embed_sentences(rows, vecs, width=2), vectors.attach_word_vectors(rows, vecs)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (embedded, attached)]
    assert not any("Broadcast" in p for p in plans)
    assert "Exchange" not in plans[0].split("MapInArrow")[0]
    assert {r.record_id: (r.n_words, r.vec) for r in embedded.collect()} == {"0": (2, [0.5, -1.5]), "1": (1, [0.0, 3.0]), "2": (0, [0.0, 0.0])}
    assert sorted((r.record_id, r.pos, r.word) for r in attached.collect()) == [("0", 0, "good"), ("1", 0, "bad")]


def test_keyword_parsing():
    kws = parse_keywords([" Foo ", "foo", "a_b", "a b", "regex:X_y", "", "REGEX:z"])
    assert [(k.kind, k.text) for k in kws] == [("bag", "foo"), ("phrase", "a_b"), ("bag", "a b"), ("regex", "regex:X_y"), ("regex", "regex:z")]
    assert kws[3].literal == "X y"


def test_distances_to_centroids_are_null_without_a_direction(spark):
    rows = [("a", [1.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 0.0]), ("d", None)]
    told = vectors.concept_distance(spark.createDataFrame(rows, "record_id string, vec array<double>"), {"x": [2.0, 0.0], "none": [0.0, 0.0]}, ["record_id"])
    assert "zip_with" not in told._jdf.queryExecution().toString()  # 300 numbers a row are too many for lambdas
    found = {(r.record_id, r.concept): r.distance for r in told.collect()}
    assert found == {("a", "x"): 0.0, ("b", "x"): 0.4, ("c", "x"): None, ("d", "x"): None} | {(k, "none"): None for k in "abcd"}
