"""The training-data operators against brute force and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
import time
import tracemalloc
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seasonlake.llm import frames, html_text, mixing, near_copies, neighbours, packing, passages, quality, token_counts, token_files, tokens, warc
from seasonlake.llm.columns import n_words
from seasonlake.llm.files import written
from seasonlake.llm.fm_index import FMIndex, sorted_suffixes
from seasonlake.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose, and by noon the lower fields were under water. Nobody in the village had seen it so high before, they said. "


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random documents with exact, near and partial copies, repeated ids and rows, nulls, blanks and one very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    for text in texts[:20]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts += [text, " ".join(changed), text.upper(), f"{text[: len(text) // 2]}\n{passage}  {text[len(text) // 2 :]}"]
    texts += ["", "  \n\t ", "one", " ".join([passage] * 3), " ".join(rng.choices(words, k=30_000)), "a\x1cb\xa0c   d"]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return [*rows, (900, None), rows[4], rows[4], (rows[7][0], "another text under an id that is taken")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(d, t, None if t is None else len(t), f"s{(d or 0) % 4}" if (d or 0) % 5 else None, "clash") for d, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int, source string, size string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_words_match_a_plain_count(docs):
    for row in docs.join(quality.quality_report(docs.dropDuplicates(["doc_id"])), "doc_id").collect():
        words = WORD.findall(row.text or "")
        if len(words) != row.n_words:
            continue  # another text under the same id
        at, covered = {}, set()
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i : i + 8]), []).append(i)
        for starts in at.values():
            covered.update(i + k for i in starts if len(starts) > 1 for k in range(8))
        assert row.n_repeat_words == len(covered)


def test_quality_keeps_prose_and_drops_junk(spark, empty):
    prose = PROSE + "Another chapter follows, with more of it."
    menu = " | ".join(f"item{i}" for i in range(60))
    marked = " ".join(f"word{i}$$$" for i in range(60))
    rows = [(1, prose), (2, menu), (3, marked), (4, prose + "\nAll rights reserved."), (5, None), (6, "")]
    kept = {r.doc_id: r for r in quality.keep_clean(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(kept) == [1, 4]
    assert "rights" not in kept[4].text
    assert quality.keep_clean(empty).count() == 0


def test_quality_keeps_clean_lines_of_all_scripts_and_topics(spark):
    recipe = "Break the cookies into small pieces and press them into the tin.\n" + PROSE
    marked = [" ".join([word] * 3 + [f"{word}{i}" for i in range(40)]) + mark for word, mark in (("ሰላም", "።"), ("សួស្តី", "។"), ("မင်္ဂလာပါ", "။"))]
    thai = " ".join(f"สวัสดี{i}" for i in range(40))
    notices = [f"{PROSE}\n{line}" for line in ("We use cookies to improve this page", "Accept all cookies", " ".join(f"tag{i}" for i in range(40)))]
    texts = [recipe, *marked, thai, *notices]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.q.clean_text for r in rows.select("doc_id", quality.quality(F.col("text")).alias("q")).collect()}
    assert [kept[i] for i in range(5)] == texts[:5]
    assert [kept[i] for i in range(5, 8)] == [PROSE] * 3


def sets_of(text: str | None, n: int) -> frozenset:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("alike", [near_copies.Alike(4, 85), near_copies.Alike()])
def test_near_copies_match_all_pairs(docs, empty, alike):
    rows = [(r.doc_id, sets_of(r.text, alike.n)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= alike.percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    want = sorted((d, len(s), first[group[i]]) for i, (d, s) in enumerate(rows))
    found = near_copies.near_copies(docs, alike)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    with_words = {group[i] for i, (_, s) in enumerate(rows) if s}
    kept = near_copies.one_of_each(docs, alike).collect()
    assert sum(bool(WORD.search(r.text or "")) for r in kept) == len(with_words)
    assert near_copies.near_copies(empty, alike).count() == 0


def test_near_copies_with_split_groups(docs, monkeypatch):
    whole = sorted(near_copies.near_copies(docs).collect())
    monkeypatch.setattr(near_copies, "PREFIX_BLOCK", 2)
    monkeypatch.setattr(near_copies, "SET_BLOCK", 2)
    assert sorted(near_copies.near_copies(docs).collect()) == whole


@pytest.mark.parametrize("shared_by_all", [30, 4])
def test_a_large_group_is_compared_without_listing_its_pairs(shared_by_all):
    n = 2500
    sets = [np.array([*range(shared_by_all), 100 + i // 2], np.uint64) for i in range(n)]
    tracemalloc.start()
    links = list(near_copies.links_of(n, (counts >= 5 for _, _, counts in near_copies.shared(sets))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == ([(0, i) for i in range(1, n)] if shared_by_all > 5 else [(i - 1, i) for i in range(1, n, 2)])
    assert peak < 64 << 20  # a number for each pair would take 25 MB, a list of them hundreds


@pytest.mark.parametrize("crowded", [1000, 2])
def test_passages_match_a_plain_search(docs, empty, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    unique = docs.dropDuplicates(["doc_id"]).checkpoint()
    seen, want = set(), []
    for row in sorted(unique.collect(), key=lambda r: r.doc_id):
        words, gone = WORD.findall(row.text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((row.doc_id, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    found = passages.without_repeats(unique).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == want
    assert passages.keep_first_passages(docs).columns == docs.columns
    assert passages.without_repeats(empty).count() == 0


def test_passages_that_repeat_within_a_run_of_words(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 3)
    texts = ["a " * 500, "a " * 22, "a b c " * 40, "x " * 21, "a " * 19]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r[0]: r[1] for r in passages.without_repeats(rows).select("row.doc_id", "n_removed").collect()}
    assert removed == {0: 499, 1: 22, 2: 117, 3: 20, 4: 0}


def test_names_spread_over_many_shards(monkeypatch):
    """Small shards find what one large shard finds, and pass on every segment of a crowded name once."""
    import pyarrow as pa

    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        words = (rng.integers(0, 2, 24) if i % 3 else np.arange(24)) + i // 150 * 100  # equal words have equal names
        rows.append({"name": i // 150, "crowded": i >= 150, "id": i, "version": 0, "start": 0, "words": words.astype("<u4").tobytes()})
    batches = [pa.RecordBatch.from_pylist(rows[k : k + 20]) for k in range(0, 400, 20)]

    def found():
        both = pa.Table.from_batches(passages.searched(iter(batches))).to_pylist()
        return sorted((r["id"], r["low"], r["high"]) for r in both if r["words"] is None), sorted(r["id"] for r in both if r["words"])

    whole = found()
    assert whole[0] and whole[1]
    monkeypatch.setattr(passages, "SHARD_WORDS", 500)
    assert found() == whole


def test_later_windows_need_the_index(monkeypatch):
    """Repeats are known by their range in the index alone."""
    import pyarrow as pa

    words = np.arange(30, dtype="<u4")
    segments = pa.array([words.tobytes(), words[5:].tobytes()], pa.binary())
    assert passages.later_windows(segments, np.arange(2))[0].tolist() == [False] * 11 + [True] * 6
    monkeypatch.setattr(FMIndex, "search", lambda self, patterns: (np.arange(len(patterns)), np.arange(len(patterns)) + 1))
    assert not passages.later_windows(segments, np.arange(2))[0].any()


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 4, rng.integers(1, 12)), 0) for _ in range(60)])
    index, suffixes = FMIndex(text), sorted_suffixes(text)
    for size in (1, 2, 4):
        patterns = rng.integers(1, 4, (50, size))
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            there = {i for i in range(len(text) - size + 1) if (text[i : i + size] == pattern).all()}
            assert (set(suffixes[low:high].tolist()) == there) if len(there) > 1 else high - low <= 1


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs, n_words(docs.text)).collect()
    assert len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - total) <= 5
    for source in {r.row.source for r in rows}:
        own = [r for r in rows if r.row.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(0 <= r.taken <= 3 * r["size"] and (r.position is None) == (r.taken == 0) for r in rows)
    report = mixing.mix_report(docs).collect()
    plain = {(d, len(WORD.findall(t or ""))) for d, t in made_up_texts()}
    assert {(r.doc_id, r["size"]) for r in report} == plain and sum(r.taken for r in report) == sum(r.taken for r in rows)
    assert mixing.training_order(docs).columns == docs.columns
    assert mixing.training_order(empty).count() == 0


def test_full_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets["b"] == 300 and targets[None] == 0
    assert targets["c"] == pytest.approx(670)


def test_positions_invert_the_schedule(spark):
    """The area under the schedule up to each position is the share that was due."""
    schedule = (1.0, 2.0, 0.5)
    for r in spark.range(0, 101).select((F.col("id") / 101).alias("due")).withColumn("t", mixing.position(F.col("due"), schedule)).collect():
        fine = np.linspace(0, r.t, 2001)
        area = np.trapezoid(np.interp(fine, [0, 0.5, 1], schedule), fine) / np.trapezoid(schedule, [0, 0.5, 1])
        assert area == pytest.approx(r.due, abs=1e-4)


def test_token_files_round_trip(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    index = token_files.write(docs, str(tmp_path / "a"), path, end_id=2).collect()
    ids = lambda t: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    want = sorted((r.doc_id, len(ids(r.text)) // 4, zlib.crc32(ids(r.text))) for r in docs.collect())
    found = sorted(token_files.read(docs.sparkSession, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [d for d, _, _ in want]
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    some = index[len(index) // 2]
    doc_id, tokens = token_files.fetch(str(tmp_path / "a"), some.file, some.offset, some.bytes)
    assert (doc_id, len(tokens)) == (some.doc_id, some.n_tokens)
    token_files.write(empty, str(tmp_path / "b"), path, end_id=2)
    assert token_files.read(docs.sparkSession, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize(("name", "blanks_count"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_of_a_batch_are_the_tokenizers_own(name, blanks_count):
    from tokenizers import Tokenizer

    plain, rng = Tokenizer.from_file(tokenizer_file(name)), random.Random(5)
    plain.encode_special_tokens = True
    # made up for the test: letters, marks and blanks that tokenizers treat in different ways, in any order
    parts = [*"abstJHİςé'',.!?-_(<012 \n\t\r\x00\x1c\x85\xa0\u2003\u0301\u030c\u0338\u20e3漢п½가ªº×😀", "  ", "'s", "'LL", "don't", "Word", "word,", "<|endoftext|>"]
    texts = [None, "", " ", *("".join(rng.choices(parts[: rng.choice((20, len(parts)))], k=rng.randint(0, 30))) for _ in range(3000))]
    want = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    ids_of = tokens.Encoder(tokenizer_file(name), blanks_count)
    assert ids_of.encode_all(pa.array(texts)) == want
    assert ids_of.encode_all(pa.array(texts)[7:90]) == want[7:90]
    assert ids_of.encode_all(pa.array([None, ""], pa.string())) == [b"", b""]


def test_words_are_learned_once_whatever_stands_around_them():
    ids_of = tokens.Encoder(tokenizer_file("word_bpe_49k.json"), blanks_count=False)
    ids_of.encode("Rain\n\nrain, (rain) RAIN")
    assert set(ids_of.pieces) == {"rain", ",", "(", ")"}


def test_idle_encoders_are_released(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_S", 0.3)
    path = tokenizer_file("byte_bpe_50k.json")
    with tokens.encoder(path, True) as first:
        assert first.encode("one two")
    with tokens.encoder(path, True) as second:
        assert second is first
    held = weakref.ref(first)
    del first, second
    for _ in range(50):
        time.sleep(0.1)
        if held() is None:
            break
    assert held() is None


def test_damaged_frames_are_noticed():
    assert frames.short_crc(b"123456789") == frames.crc32c([b"123456789"])[0] == 0xE3069283
    data = bytearray(b"".join(frames.framed([b"", b"abc", bytes(1000)])))
    assert [len(p) for group in frames.unframed(io.BytesIO(bytes(data))) for p in group] == [0, 3, 1000]
    data[60] ^= 1
    with pytest.raises(ValueError):
        list(frames.unframed(io.BytesIO(bytes(data))))


def test_packing_is_gapless_and_tight(docs, empty):
    rows = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 2
    assert packing.cut(600, 256) == [(0, 88), (88, 256), (344, 256)]
    assert packing.pack(empty, tokenizer_file("byte_bpe_50k.json"), end_id=0).count() == 0


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    pages = [(i, f"http://example.com/{i} a", "<p>same</p>" if i % 3 else f"<p>{i} é</p>") for i in range(40)] + [(50, None, None), (51, "x", "")]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    found = {r.page_id: r for r in warc.read(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages) and found[1].record_type == "response" and found[50].payload_bytes == 0
    assert found[2].refers_to == 1 and found[51].refers_to == 50
    for i, _, html in pages:
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    records = [warc.record(i, "http://example.com", "2027-01-01T00:00:00Z", b"WARC/1.1\r\n x %d" % i * 40, None) for i in range(9)]
    for packed in ([warc.member(r) for r in records], records):
        data = bytearray(b"".join(packed))
        at = len(b"".join(packed[:4])) + len(packed[4]) // 2  # deliberately corrupted in the middle of the fifth record
        data[at] ^= 0x5A
        out = list(warc.salvage(io.BytesIO(bytes(data)), len(data)))
        assert sum(f.damage is None for f in out) == 8 and sum(f.length for f in out) == len(data)


def test_archives_of_other_writers_are_read_whole():
    records = [warc.record(i, "http://example.com", "2027-01-01T00:00:00Z", random.Random(i).randbytes(3000), None) for i in range(9)]
    long = records[0].replace(b"\r\n", b"\r\nNote: " + b"x" * 200_000 + b"\r\n", 1)

    def ids(data: bytes) -> list[str | None]:
        return [f.fields.get("warc-record-id", "")[10:-1] if not f.damage else None for f in warc.salvage(io.BytesIO(data), len(data))]

    assert ids(long + records[1]) == ids(warc.member(long + records[1])) == ["0", "1"]
    whole = b"".join(records)
    assert ids(warc.member(whole) + warc.member(records[0])) == [*"012345678", "0"]
    hurt = bytearray(whole)
    hurt[len(whole) // 2] ^= 0x5A  # deliberately corrupted in the middle of the fifth record
    assert ids(warc.member(bytes(hurt))) == [*"0123", None, *"5678"]
    assert ids(warc.member(whole)[: len(whole) // 2]) == [*"0123", None]


def test_archives_are_read_without_the_drafts_of_lost_tasks(spark, tmp_path):
    page = warc.member(warc.record(1, "http://example.com", "2027-01-01T00:00:00Z", b"<p>page</p>", None))
    with pytest.raises(InterruptedError), written(f"{tmp_path}/pages-000000.warc.gz") as out:
        out.write(page)
        raise InterruptedError
    with written(f"{tmp_path}/pages-000000.warc.gz") as out:
        out.write(page)
    assert len(list(tmp_path.iterdir())) == 2
    assert [r.page_id for r in warc.read(spark, str(tmp_path)).collect()] == [1]


def test_main_text_leaves_the_frame_out():
    body = f"<h1>Title &amp; more</h1><p>{PROSE}</p><p><b>{PROSE}<br><p>End."
    page = (
        f"<html><head><title>t</title></head><body><header>Top</header><nav><a href='/'>Home</a></nav><div class='ad'>{PROSE}</div><article>{body}</article>"
        f"<aside>{PROSE}</aside><div id=comments><p>{PROSE}</p></div><form><p>Mail</p></form><script>'</p>'</script><footer>{PROSE}</footer></body></html>"
    )
    assert html_text.main_text(page) == "\n\n".join(["Title & more", PROSE.strip(), PROSE.strip(), "End."])
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""
    assert html_text.main_text("just text") == "just text"


@pytest.mark.parametrize("names", ["content has-sidebar", "site no-sidebar", "elementor-widget", "sidebar-left", "post comments-open", "header-fixed"])
def test_main_text_of_a_container_named_after_its_layout(names):
    aside = f"<div class='sidebar'><p>{PROSE}</p></div><div id='comments'>{f'<p>{PROSE}</p>' * 20}</div>"
    page = f"<body><div class='{names}'><h1>Title</h1><p>{PROSE * 5}</p><p>End.</p>{aside}</div></body>"
    assert html_text.main_text(page) == "\n\n".join(["Title", (PROSE * 5).strip(), "End."])


@pytest.mark.parametrize("inside", ["main", "div"])
def test_main_text_keeps_short_sections(inside):
    links = "<ul><li><a href='/a'>One page</a></li><li><a href='/b'>Another page</a></li></ul>"
    long, short = f"<section><h2>Long</h2>{f'<p>{PROSE}</p>' * 9}</section>", "<section><h2>Short</h2><p>It ends here.</p></section>"
    expected = "\n\n".join(["Long", *[PROSE.strip()] * 9, "Short", "It ends here."])
    assert html_text.main_text(f"<body><{inside}>{long}{short}</{inside}><div><h3>More</h3>{links}</div></body>") == expected
    assert html_text.main_text(f"<body><{inside}><div>{long}</div><div>{short}</div></{inside}>{links}</body>") == expected


@pytest.mark.parametrize("name", ["rail", "teaser", "offer-box", "site-alert", "author-bio", "outbrain"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_leaves_out_boxes_of_any_name(name, article):
    box = f"<div class='{name}'><p>Save half on shoes this week only.</p></div>"
    text = f"<{article} class='text'><p>{PROSE}</p><p>End.</p></{article}>"
    for page in (f"<body>{box}{text}{box}</body>", f"<body><div>{box}</div><div class='page'>{text}{box}</div></body>"):
        assert html_text.main_text(page) == f"{PROSE.strip()}\n\nEnd."
    titled = f"<body><div class='top'><h1>Title</h1></div>{box}{text}</body>"
    assert html_text.main_text(titled) == f"Title\n\n{PROSE.strip()}\n\nEnd."


def test_main_text_is_where_the_points_are(monkeypatch):
    """Two long paragraphs outweigh many short lines; without points for length and commas they wouldn't."""
    page = f"<body><div class='offers'>{'<p>Now half off</p>' * 4}</div><div class='text'>{f'<p>{PROSE}</p>' * 2}</div></body>"
    assert html_text.main_text(page) == "\n\n".join([PROSE.strip()] * 2)
    monkeypatch.setattr(html_text, "worth", lambda text, links: 1.0)
    assert html_text.main_text(page) != "\n\n".join([PROSE.strip()] * 2)


@pytest.mark.parametrize("tag", ["<svg/>", "<math />", "<title/>", "<button>", "<select>", "<script src='a.js'/>", "<svg><svg></svg>"])
def test_main_text_goes_on_behind_an_element_without_end(tag):
    for rest in ("", "<svg><title>Icon</title></svg><button>Press</button><select><option>One</select><script>'<script>'</script>"):
        assert html_text.main_text(f"<body><p>{PROSE}</p>{tag}<p>{PROSE}</p>{rest}<p>End.</p>") == "\n\n".join([PROSE.strip(), PROSE.strip(), "End."])
    assert html_text.main_text("<p>Start.</p><script>run(1)<p>End.</p>") == "Start.\n\nEnd."


@pytest.mark.parametrize("tags", ["<div>", "<div><p>word", "<div></table>", "<div><li>word"])
def test_main_text_takes_linear_time_on_unclosed_tags(tags):
    began = time.process_time()
    text = html_text.main_text(f"<body><p>{PROSE}</p>{tags * 30_000}")
    assert text.startswith(PROSE.strip()) and time.process_time() - began < 10


def test_piece_counts_match_greedy_matching(docs):
    vocabulary = ["a", "b", "c", "ab", "abc", "abcd", "bcx", "cd", "Ġ", "Ġa", "Ġabca"]
    counter, rng = token_counts.PieceCounter(vocabulary), random.Random(3)
    for _ in range(500):
        word, at, n = "Ġ" + "".join(rng.choices("abcdx", k=rng.randint(0, 9))), 0, 0
        while at < len(word):
            fit = max((len(v) for v in vocabulary if word.startswith(v, at)), default=0)
            if not fit:
                n = 1
                break
            at, n = at + fit, n + 1
        assert counter.count(word) == n
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(counts) == docs.count() and all(r.n_tokens >= r.n_words for r in counts)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 24)).astype("f4"))]
    odd = [(1000, None), (1050, [0.0] * 24), (1100, [float("nan")] * 24), (1150, [1.0, 2.0]), (1200, [None] * 24), (1250, vectors[3][1]), (1300, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.search(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids = np.array([*range(600), 1250])
    unit = np.array([v for _, v in vectors] + [vectors[3][1]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    queries, hits = [i for i in ids if i % 50 == 0], 0
    assert sorted(found) == queries
    for q in queries:
        order = sorted((-round(float(s), 12), int(i)) for i, s in zip(ids, unit @ unit[ids == q][0]) if i != q)
        hits += len({i for _, i in order[:5]} & set(found[q]))
    assert hits >= 0.95 * 5 * len(queries)


def test_neighbours_send_no_vectors_through_the_driver(spark):
    vectors = np.random.default_rng(3).standard_normal((200, 4)).tolist()
    found = neighbours.search(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 4 * 5
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]
