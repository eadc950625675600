"""Text operators against brute force on small rows; every text, address and number here is made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelforge.llm import decontamination, mixing, pii, quality_rules, quotations, sharding, simhash, url_rules
from panelforge.llm.components import connected_components
from panelforge.llm.labelled import id_fold
from panelforge.llm.quality_votes import leading_axes, quality_scores
from panelforge.llm.toxicity import toxicity_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns named like those that operators add or use inside.
SCHEMA = "doc_id long, text string, source string, size string, shard string, fp string, block string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(("alpha", "beta", "gamma", "delta", "river", "stone", "lamp", "Über", "né")) + str(draw.randrange(300)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 30_000)
    texts = [None, "", " \n\t", "one", "one two", "a a a a a a", long, "x\n\nx\nx\ny", prose(2, 200), prose(2, 200), prose(2, 200) + " more", prose(3, 90), "# $ %% a|b " * 30]
    made = [(i, t, ("src1", "src2", None)[i % 3], "s", "s", "s", "s") for i, t in enumerate(texts)]
    return [*made, made[8], (None, prose(2, 200), "src1", "s", "s", "s", "s"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def counts(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(docs, rows, nothing):
    report = quality_rules.quality_report(docs).collect()
    assert Counter((r[0], *r[1:6]) for r in report) == Counter((row[0], *counts(row[1])) for row in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in report)
    assert not any(r.kept and r.base_failed for r in report)
    assert {r.doc_id for r in report if r.kept} == {None, 6, 8, 9, 10, 11}
    assert quality_rules.quality_report(nothing).count() == 0


def test_cascade_runs_the_most_rejecting_rules_first_and_keeps_the_verdict(docs):
    never = quality_rules.Rule("never", lambda m: m("n_words") < 0)
    ordered = quality_rules.cascade_order(docs, (never, *quality_rules.RULES))
    assert ordered[-1].name in {rule.name for rule in (never, *quality_rules.RULES)} and ordered[0].name != "never"
    kept = {r.doc_id for r in docs.where(quality_rules.kept_by_rules(docs)).collect()}
    assert kept == {r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()}


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_fingerprints_connect_as_by_brute_force(spark, radius):
    draw = random.Random(radius)
    values = {draw.getrandbits(64) for _ in range(20)}
    for start in list(values)[:4]:
        for _ in range(40):
            start ^= sum(1 << b for b in draw.sample(range(64), draw.randrange(1, radius + 2)))
            values.add(start)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fp long"), radius)
    found = {r.node: r.component for r in connected_components(links).collect()}
    for a in signed:
        reach, todo = {a}, [a]
        while todo:
            at = todo.pop()
            near = {b for b in signed if (signed[at] ^ signed[b]).bit_count() <= radius} - reach
            reach |= near
            todo += near
        assert found.get(a, a) == min(reach)


def test_near_duplicates_group_copies_and_blank_texts(docs, nothing):
    groups = simhash.near_duplicates(docs).collect()
    by_id = {r.doc_id: r.component_id for r in groups if r.doc_id is not None}
    assert len(groups) == docs.count()
    assert by_id[0] == by_id[1] == by_id[2] == 0 and by_id[8] == by_id[9] == 8 and by_id[11] == 11
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_of_copies_stays_whatever_its_id(spark):
    a, b, c = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(None, a), (None, a), (5, b), (5, b), (7, b), (7, c), (None, c), (3, prose(14, 80))]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, a), (5, b), (7, c), rows[-1]])


def test_copies_are_dropped_without_shuffling_texts(spark, capsys):
    rows = [(i, prose(100 + i % 50, 60)) for i in range(400)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(7), "")
        kept.explain("formatted")
        plan = capsys.readouterr().out
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert shuffled and not any("text#" in columns for columns in shuffled)
        assert sorted(r.doc_id for r in kept.collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_contained_items_match_shingle_sets(spark, docs, nothing):
    hidden = " ".join(prose(1, 30_000).split()[20_000:20_040])
    changed = " ".join([*prose(3, 90).split()[:30], "unlike", "words"])
    items = [(1, hidden), (2, hidden), (3, changed), (4, "not there at all in any document of this test"), (5, None), (6, ""), (None, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {(6, 1), (6, 2), (11, 3), (4, None)}
    assert decontamination.contaminated_documents(nothing, benchmark).count() == 0
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "So it is: the Blue, lamp! shines over all of the town"), (2, "the blue river and the lamp of the town"), (3, "blue lamp")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "blue lamp"), (2, "Blue lamp?"), (3, "town"), (4, "shines over all of the town"), (5, "")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 3), (3, 1), (3, 2)]
    least = docs.select("doc_id", decontamination.contained_items(F.col("text"), benchmark, least_words=5).alias("hits")).where("size(hits) > 0")
    assert [(r.doc_id, [h.item_id for h in r.hits]) for r in least.collect()] == [(1, [4])]


def test_shards_are_even_gapless_and_repeatable(spark, docs, nothing):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text again").otherwise(F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int"))).alias("text"))
    placed = sharding.sharded(many, 8).select("doc_id", "size", "shard", "slot").toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    again = sharding.sharded(many.repartition(5), 8).select("doc_id", "size", "shard", "slot").toPandas()
    assert placed.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert sharding.sharded(docs, 4).count() == docs.count() and sharding.sharded(nothing, 4).count() == 0


def test_equal_texts_stay_together_and_equal_records_are_dealt_out(spark):
    alike = [(7, "one record, many times over")] * 1000
    pairs = [(i, prose(i // 2, 20)) for i in range(2000)]
    docs = spark.createDataFrame([(*row, "kept") for row in alike + pairs], "doc_id long, text string, place string").repartition(5)
    placed = sharding.sharded(docs, 8).toPandas()
    assert len(placed) == 3000 and set(placed.place) == {"kept"}
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert (placed[placed.doc_id != 7].groupby("text").shard.nunique() == 1).all()


def test_range_lookup_counts_boundaries(spark):
    for boundaries in ([], [5], [0, 1, 2, 3, 7, 9, 12]):
        found = spark.range(-2, 15).select("id", sharding.range_of(F.col("id"), boundaries).alias("n")).collect()
        assert all(r.n == sum(b <= r.id for b in boundaries) for r in found)


def test_mix_reaches_targets_without_a_third_pass(docs, rows, nothing):
    taken = mixing.taken_words(docs, block_words=64).toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 2 * taken["size"]).all()
    by_source = taken.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by_source.taken - by_source.target).abs() <= 64 + 0.05 * by_source.target).all()
    assert abs(by_source.target.sum() - 1.5 * taken["size"].sum()) < 1
    assert mixing.taken_words(nothing).count() == 0 and mixing.mixed_documents(nothing).count() == 0


def test_mixed_documents_hold_the_words_taken(docs):
    distinct = docs.dropDuplicates(["doc_id", "text"])
    mixed = mixing.mixed_documents(distinct, block_words=64)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == mixing.taken_words(distinct, block_words=64).agg(F.sum("taken")).first()[0]


def test_documents_drawn_in_part_give_unbroken_runs_with_their_line_breaks(spark):
    texts = {i: "\n  " + "".join(f"w{i}x{k}" + ("\n\n" if k % 7 == 0 else " \t" if k % 5 == 0 else " ") for k in range(100 + 37 * i)) for i in range(12)}
    docs = spark.createDataFrame([(i, t, f"src{i % 3}", len(t)) for i, t in texts.items()], "doc_id long, text string, source string, n_chars long")
    mixed = mixing.mixed_documents(docs, block_words=16).collect()
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in mixed)
    assert any(r.text != texts[r.doc_id] and "\n\n" in r.text for r in mixed) and len(mixed) > 2 * len(texts)
    assert sum(len(WORD.findall(r.text)) for r in mixed) == mixing.taken_words(docs, block_words=16).agg(F.sum("taken")).first()[0]


def test_targets_stop_at_two_passes_and_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # "a" stops at 20; 2245 remain for weights 2 and 1, within both caps.
    assert found == pytest.approx({"a": 20, "b": 2245 * 2 / 3, None: 2245 / 3})


def base_spans(text):
    shapes = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = []
    for kind, shape in shapes.items():
        for run in re.finditer(shape, text):
            digits = re.sub("[^0-9]", "", run[0])
            valid = {"email": True, "ip": max(map(int, re.findall("[0-9]+", run[0])), default=0) <= 255, "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}
            found += [(kind, *run.span())] if valid[kind] else []
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_anchor_expansion_equals_scanning_with_patterns():
    draw, find = random.Random(5), pii.Finder()
    parts = ("1", "55", "300", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "É", "İ", "4111 1111 1111 1111", "x@y.z", "+44 20 7946 0958")
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        assert [s for s in find(text) if s[0] in pii.BASE_KINDS] == base_spans(text), text


def test_personal_data_adds_logins_and_accounts(spark, nothing):
    text = "see https://me:secret@host.example/x and IBAN DE89 3704 0044 0532 0130 00."
    found = pii.personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [s.split(":")[0] for s in found[0].spans.split(",")].count("login") == 1 and "account" in found[0].spans
    assert found[1].spans == "" and found[1].n_email == 0 and pii.personal_data(nothing).count() == 0


def test_personal_data_survives_huge_ids_zeros_and_endless_digits(spark):
    texts = [(None, "a@b.c"), (2**53 + 1, "0" * 5000 + ".1.1.1"), (3, "7" * 1_000_000), (4, "1." * 200_000)]
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card) for r in pii.personal_data(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()}
    assert found == {None: (1, 0, 0), 2**53 + 1: (0, 1, 0), 3: (0, 0, 0), 4: (0, 50_000, 0)}


def test_url_rules_equal_trying_every_rule_on_odd_hosts(spark):
    draw = random.Random(8)
    names = ("a", "b", "com", "a.com", "b.a.com", "", ".", "a..com", "com.", "x" * 50 + ".a.com", "l." * 20_000 + "com")
    rules = [(draw.choice(url_rules.VERDICTS), host, path) for host in ("com", "a.com", "b.a.com", "a") for path in ("/", "/p", "/p/q", "") if draw.random() < 0.7]
    urls = [f"h://{host}{path}" for host in names for path in ("", "/", "/p", "/p/q/r", "/q?x")]

    def by_hand(url):
        host, path = re.match(r"h://([^/?#]*)([^?#]*)", url).groups()
        fitting = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fitting)[2:] if fitting else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()] == [by_hand(u) for u in urls]


def test_items_in_scripts_without_spaces_and_with_vowel_signs_are_found(spark):
    docs = spark.createDataFrame([(1, "他说今天天气很好我们去公园吧。"), (2, "यह हिन्दी में लिखा गया एक वाक्य है"), (3, "ह न द")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "今天天气很好我们去"), (2, "हिन्दी में लिखा गया एक वाक्य"), (3, "हिन")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, benchmark).collect()) == [(1, 1), (2, 2)]


def test_pipeline_keeps_columns_whatever_their_names(spark, odd_dir, tmp_path):
    """From end to end on odd tables, with extra columns named like internal ones."""
    names = ("row_key", "place", "phrases", "draw", "range_key", "whole", "runs", "of_id", "of_tag", "first", "member", "key", "block", "before", "component_id")
    for table in ("documents", "benchmark"):
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        rows.withColumns({n: F.lit(n) for n in names} if table == "documents" else {}).write.parquet(str(tmp_path / f"{table}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text", "shard", "slot", *names).toPandas()
    assert len(result) > 100 and all((result[n] == n).all() for n in names)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in result.groupby("shard")["slot"])


def test_short_benchmark_items_are_leaks_unless_many_documents_hold_them(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 30) + (" blue lamp" if i % 2 else "")) for i in range(40)] + [(99, "a purple lantern, they said"), (100, None)], "doc_id long, text string")
    spark.createDataFrame([(1, "blue lamp"), (2, "purple lantern"), (3, prose(4, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*range(40), 100} - {4}


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/a"), ("allow", "www.shop.com", "/a"), ("block", "net", "/x/")]
    urls = ["https://WWW.Shop.com/about?x", "http://m.shop.com/a", "http://shop.com/", "http://shop.com", "http://b.net/x/1#y", "http://internet/x/", None, "shop.com/a", "", "a://b://shop.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert found == [("www.shop.com/a", "allow"), ("shop.com/a", "block"), ("com/", "allow"), none, ("net/x/", "block"), none, none, none, none, none]
    assert all(r.rule is None for r in url_rules.judge_urls(pages, []).collect())


def test_replies_are_ordered_without_their_quotations(spark):
    mails = [
        (1, 10, "ann", "Shall we meet?\nAt noon."),
        (2, 20, "bob", "> Shall we meet?\n> At noon.\nYes."),
        (3, 30, "ann", "> > Shall we meet?\n>  yes. \nGood."),
        (4, 40, "eve", "> Unknown words\nHello"),
        (5, 50, "eve", None),
        (6, 60, "dan", "Shall we meet?"),
        (7, 70, "eve", "> Shall we meet?\nNo."),
    ]
    found = quotations.conversations(spark.createDataFrame(mails, "message_id long, sent long, role string, text string"))
    placed = {r.message_id: (r.conversation_id, r.turn, r.text) for r in found.collect()}
    assert placed == {1: (1, 0, "Shall we meet?\nAt noon."), 2: (1, 1, "Yes."), 3: (1, 2, "Good."), 4: (4, 0, "Hello"), 5: (5, 0, ""), 6: (6, 0, "Shall we meet?"), 7: (6, 1, "No.")}
    assert quotations.conversations(spark.createDataFrame([], "message_id long, sent long, role string, text string")).count() == 0


def test_deeper_quotations_link_where_the_message_between_is_missing(spark):
    mails = [
        (1, 10, "ann", "Shall we meet?"),
        (2, 20, "bob", "> Shall we meet?\n"),
        (3, 30, "ann", "> > Shall we meet?\nAre you there?"),
        (5, 50, "bob", "> > > Shall we meet?\n> > Are you there?\n> A lost reply\nSorry, yes."),
    ]
    found = quotations.conversations(spark.createDataFrame(mails, "message_id long, sent long, role string, text string"))
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in found.collect()} == {1: (1, None), 2: (1, 1), 3: (1, 1), 5: (1, 3)}


def test_replies_of_interleaved_threads_stay_in_their_own(spark):
    mails = [
        (1, 10, "ann", "Report\nPlease read the long attached report.\nThanks"),
        (2, 20, "bob", "Budget\nPlease read the long attached report.\nRegards"),
        (3, 30, "cat", "> Report\n> Please read the long\n> attached report.\n> Thanks\nDone."),
        (4, 40, "dan", "> Budget\n> Please read the long attached report.\n> Regards\nDone."),
        # Equal texts, told apart by what they quote.
        (5, 50, "ann", "> > Report\n> > Please read the long attached report.\n> > Thanks\n> Done.\nGreat."),
        # Parts of a passage, whose longest line another thread repeated later.
        (6, 60, "eve", "> Report\n> Please read the long attached report.\nWhere is it?"),
    ]
    found = quotations.conversations(spark.createDataFrame(mails, "message_id long, sent long, role string, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 1}


@pytest.mark.parametrize(("score", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_classifiers_rank_held_out_texts(spark, score, label):
    """Marked texts carry an insult and shout; they are the positive class for one label, the negative for the other."""
    texts = [(i, prose(i, 60) + (" YOU STUPID IDIOT!!! " * 8 if i % 3 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int((i % 3 == 0) == (label == "toxic"))) for i in range(400)], f"doc_id long, {label} int")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    found = score(docs, labels, ~held_out).withColumn("held_out", held_out).toPandas()
    assert len(found) == 402 and found.score.between(0, 1).all()
    test = found[found.held_out & (found.doc_id < 400)]
    assert (((test.score >= 0.5) == (test.doc_id % 3 == 0)) == (label == "toxic")).mean() > 0.95
    assert score(docs, labels.limit(0), ~held_out).agg(F.max("score")).first()[0] == 0


def test_texts_written_alike_are_told_apart_by_their_words(spark):
    # Made-up words, all of the same kinds of letters in the same order.
    good, poor = ("bado", "kemi", "tuso", "nire"), ("gafu", "zoli", "pexa", "vimo")
    texts = [(i, " ".join((good if i % 2 else poor)[(i * k) % 4] for k in range(3, 40))) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels, F.col("doc_id") < 80).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(80, 120))


def test_leading_axes_equal_a_full_decomposition():
    draw = np.random.default_rng(3)
    rows = (draw.standard_normal((300, 90)) * 0.8 ** np.arange(90)).astype(np.float32)
    full = np.linalg.svd(rows, full_matrices=False)[2][:10].T
    assert np.allclose(np.abs((leading_axes(rows, 10) * full).sum(axis=0)), 1, atol=1e-3)
    assert leading_axes(rows[:4], 10).shape == (90, 4)
