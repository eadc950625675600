"""Token counts, infilling and token alignment against direct use of the tokenizer libraries; all texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.llm import alignment, infilling, token_counts, vocabulary

A_FILE, B_FILE = (vocabulary.tokenizer_file(name) for name in (vocabulary.BYTE_LEVEL_FILE, vocabulary.PIECE_FILE))


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    parts = ["the", " river", "'s", "'ve", " 12", "3", "\n", "  ", "\t", " ", " ", "　", "!?", " --", "Été", "中文", "हि", "\U0001f600", "é", "▁", "<s>", "<|endoftext|>", " <|endoftext|> ", "<|endof", "\x00", "<0x41>", "\U0001e900", "힣", "͸"]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(300)]
    return [None, "", " ", "\n\n", "a", *mixed, mixed[0], mixed[0], "a b" * 20_000, "x" * 30_000, "\n" * 5_000, " \n" * 3_000 + "end"]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "p", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "a b", "p", "s"), (None, None, None, None)], "doc_id long, text string, pieces string, specials string").repartition(3)


def rows_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT, 40, 0])
def test_token_counts_equal_the_library(spark, docs, frequent):
    tokenizer = Tokenizer.from_file(A_FILE)
    found = token_counts.token_counts(docs, A_FILE, frequent=frequent).collect()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows_of(docs)]
    assert Counter(map(tuple, found)) == Counter(expected)
    assert token_counts.token_counts(docs.limit(0), A_FILE).count() == 0


def test_frequent_pre_tokens_never_exceed_their_number(spark):
    counted = spark.range(1, 2000).select(F.col("id").alias("times"))
    for most in (0, 1, 10, 500, 5000):
        least = token_counts.least_frequency(counted, most)
        assert counted.where(F.col("times") >= least).count() <= most
    assert token_counts.least_frequency(counted, 5000) == 1


@pytest.mark.parametrize("frame_chars", [1, 7, 1 << 16])
def test_infilled_texts_are_cut_after_the_drawn_lines(spark, docs, frame_chars):
    small = docs.where("length(text) < 3000 or text is null") if frame_chars < 100 else docs
    how = infilling.Infilling(frame_chars=frame_chars)
    made = infilling.infilled(small, how).withColumn("output", infilling.unpacked_text(F.col("frames"))).collect()
    assert len(made) == small.count()
    by_id = dict(rows_of(small))
    forms = Counter()
    for row in made:
        if row.doc_id is None:
            continue
        text = by_id[row.doc_id] or ""
        lines = text.split("\n")
        lines = [line + "\n" for line in lines[:-1]] + ([lines[-1]] if lines[-1] else [])
        digest = hashlib.sha256(f"7:{row.doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
        form = "plain" if not text else "spm" if h4 % 100 < 50 else "psm"
        output = {"plain": text, "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}[form]
        assert (row.n_lines, row.form, row.output) == (len(lines), form, output)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert "".join(infilling.restored(row.output, row.form)) == text
        whole = zstandard.ZstdDecompressor().stream_reader(b"".join(map(bytes, row.frames)), read_across_frames=True).read()
        assert whole.decode() == output
        forms[form] += 1
    assert min(forms[form] for form in ("plain", "spm", "psm")) >= 2


def test_texts_with_marks_stay_plain_and_digests_agree(spark):
    texts = {1: "one <M> two\nthree", 2: "first\nsecond\nthird < S>\n", 3: None, 4: "<S", 5: "P>\n<"}
    made = infilling.infilled(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for row in made.withColumn("d", infilling.digests(F.col("frames"), F.col("form"))).withColumn("output", infilling.unpacked_text(F.col("frames"))).collect():
        assert row.form == "plain" if row.doc_id in (1, 3) else row.form in ("spm", "psm")
        assert row.d.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
        assert row.d.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def links_by_hand(texts):
    """Groups and links of each text, token by token."""
    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    alphabet, found = vocabulary.byte_alphabet(), []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelled = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in spelled):
            found.append(([], Counter(), 0, 0))
            continue
        ends = []
        for side in spelled:
            at = 0
            ends.append([at := at + len(token) for token in side])
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, places = [], [0, 0]
        for stop in common:
            group = []
            for side in (0, 1):
                first = places[side]
                while places[side] < len(ends[side]) and ends[side][places[side]] <= stop:
                    places[side] += 1
                group.append(ids[side][first : places[side]])
            groups.append(group)
        links = Counter()
        for of_a, of_b in groups:
            for (x, m), (y, n) in ((p, q) for p in Counter(of_a).items() for q in Counter(of_b).items()):
                links[x, y] += m * n
        found.append((groups, links, len(ids[0]), len(ids[1])))
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_links_equal_those_counted_by_hand(spark, docs, monkeypatch, small_blocks):
    if small_blocks:
        # Many slices and blocks; the function that workers are sent carries these values.
        monkeypatch.setattr(alignment, "SLICE_CHARS", 500)
        monkeypatch.setattr(alignment, "BLOCK_LINKS", 2000)
    rows = rows_of(docs)
    expected = links_by_hand([t for _, t in rows])
    documents = Counter(pair for _, links, _, _ in expected for pair in links)
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    by_hand = Counter()
    for (doc_id, _), (groups, links, n_a, n_b) in zip(rows, expected, strict=True):
        best = sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
        total = sum(n * documents[pair] for pair, n in links.items())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        by_hand[doc_id, n_a, n_b, len(groups), sum(links.values()), best, total, written] += 1
    found = alignment.token_links(docs, A_FILE, B_FILE)
    assert Counter(map(tuple, found.collect())) == by_hand
    assert alignment.token_links(docs.limit(0), A_FILE, B_FILE).count() == 0


def test_wide_groups_are_counted_like_narrow_ones(texts, monkeypatch):
    with open(B_FILE, "rb") as file:
        align = alignment.Aligner(vocabulary.read_vocabulary(A_FILE).ranks(), file.read())
    narrow = align(texts)
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    wide = align(texts)
    both = [Counter() for _ in range(2)]
    for count, found in zip(both, (narrow, wide), strict=True):
        for key, times in zip(found.keys.tolist(), found.times.tolist(), strict=True):
            count[key] += times
    assert both[0] == both[1] and len(wide.keys) < len(narrow.keys)


def test_bitmaps_of_many_and_of_few_texts_hold_the_same(spark):
    draw = random.Random(1)
    keys = sorted({draw.randrange(5) << 16 | draw.randrange(1 << 16) for _ in range(60_000)} | {9 << 16 | 3, 9 << 16 | 65_535})
    pairs, maps = alignment.bitmaps(alignment.np.array(keys))
    assert [(p << 16) + int(at) for p, m in zip(pairs.tolist(), maps.to_pylist(), strict=True) for at in alignment.positions_in(m)] == keys
    counted = spark.createDataFrame([(bytearray(m),) for m in maps.to_pylist()], "texts binary").select(alignment.texts_in(F.col("texts"))).collect()
    assert [n for (n,) in counted] == [sum(k >> 16 == p for k in keys) for p in pairs.tolist()]
