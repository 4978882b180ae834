"""Leaked passages, collocations and spelling variants against plain counts, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from seasonlake.llm import collocations, leaks, spellings

LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts(seed: int, n: int, letters: str = "abcdé") -> list[str | None]:
    """Random documents over few words, with repeats, odd blanks, marks, nulls and one long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(30)]
    texts = []
    for _ in range(n):
        tokens = rng.choices(words, weights=range(30, 0, -1), k=rng.randint(0, 80))
        texts.append("".join(t.upper() * (rng.random() < 0.1) or t + rng.choice(["", "", "", ",", ".", "\n", "\t", " "]) + " " for t in tokens))
    return [*texts, *texts[:5], None, "", " \n\t", " ".join(rng.choices(words, k=20_000))]


def leaked(docs, items):
    def windows(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return words, {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} if words else set()

    known = [(item_id, windows(text)[1]) for item_id, text in items]
    for doc_id, text in docs:
        words, _ = windows(text)
        hit, found = set(), set()
        for item_id, wanted in known:
            for window in wanted:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= {str(item_id)} - {"None"}
        yield doc_id, len(words), len(hit), sorted(found)


@pytest.mark.parametrize("shortest", [10, 1])
def test_leaks_match_a_plain_search(spark, shortest):
    rng = random.Random(shortest)
    words = [f"w{i}é" if i % 7 else f"W{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(50)]
    items = [(i, " - ".join(texts[i].split()[3 : 3 + rng.randint(shortest, 25)])) for i in range(0, 40, 2)]
    items = [(i, t) for i, t in items if len(t.split(" - ")) >= shortest]
    items += [(7, items[0][1]), (None, texts[41]), (8, None), (9, ""), (0, texts[43])]
    texts += [texts[0] + "!" + texts[2], None, "", " ".join(texts[:20]), texts[0].upper()]
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[6])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, marks string").repartition(3)
    bench = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string")
    found = [tuple(r) for r in leaks.leak_report(frame, bench).collect()]
    assert sorted(found, key=repr) == sorted(leaked(docs, items), key=repr)
    assert leaks.leak_report(frame.limit(0), bench).count() == 0
    assert leaks.leak_report(frame, bench.limit(0)).where("n_hit > 0 OR n_words IS NULL").count() == 0
    kept = leaks.without_leaks(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} <= {d for d, _, n, _ in leaked(docs, items) if not n}


def best_phrases(rows, rules):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= rules.least}
        inside = {q for p, b in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if 100 * b >= rules.inside_percent * f[q := p[i : i + size]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[: rules.most], 1):
            yield lang, rank, phrase, -a, l, r, totals[lang], -score


@pytest.mark.parametrize("group_bytes", [48 << 20, 40_000, 5_000])
def test_collocations_match_plain_counts(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(collocations, "GROUP_BYTES", group_bytes)
    texts = made_up_texts(3, 150)
    rows = [(text, [None, "en", "de", "en"][i % 4], "clash") for i, text in enumerate([*texts, *["the same words every time"] * 60])]
    frame = spark.createDataFrame(rows, "text string, lang string, n string").repartition(4)
    rules = collocations.Rules(most=300)
    found = [tuple(r) for r in collocations.collocations(frame, rules).collect()]
    assert sorted(found) == sorted(best_phrases([r[:2] for r in rows], rules))
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "PORTION", 50)
    import pyarrow as pa

    texts = ["one two, three four. " * 20, None, "x" * 200, "", "a b\nc d"]
    batch = pa.RecordBatch.from_pydict({"text": [t for t in texts if t], "lang": ["en"] * 3})
    cut = [part for parts, _ in collocations.portions(iter([batch])) for part in parts]
    assert b"".join(cut).decode() == "".join(t for t in texts if t)
    assert max(map(len, cut)) == 200
    assert all(part[-1:] in b",.x\nd " for part in cut)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group", [8192, 6])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spellings, "GROUP", group)
    rng = random.Random(9)
    words = ["".join(rng.choices("aebstÿé", k=rng.randint(5, 8))) for _ in range(60)]
    for word in list(words):
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "o" + word[at:], word[:at] + "u" + word[at + 1 :], word[:at] + word[at:][::-1]]
    chain = ["abcdefgh"[:k] + "zzzzzz" for k in range(4)]
    tokens = [w for w in words for _ in range(rng.choice([1, 5, 6, 25, 30, 160]))] + [w for k, w in enumerate(chain) for _ in range(5 * 5**k)] + ["y" * 3000, "y" * 3001] * 7
    rng.shuffle(tokens)
    texts = [" ".join(w.upper() if "ÿ" not in w and "é" not in w and i % 9 == 0 else w + rng.choice(["", "1", "."]) for w in tokens[i :: 40]) for i in range(40)]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t) for w in [w.translate(LOWER)] if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    by_length = sorted(counts, key=len)
    monkeypatch.setattr(spellings, "BLOCK", 5)
    pairs = {frozenset((by_length[i], by_length[j])) for a, b in spellings.near_in_block(by_length) for i, j in zip(a, b)}
    assert pairs == {frozenset((v, w)) for v in counts for w in counts if one_edit(v, w)}
    want, forms = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[w] = (n, len(near), forms[w], counts.get(forms[w]))
    rows = [(t, "clash") for t in [*texts, None, ""]]
    frame = spark.createDataFrame(rows, "text string, word string").repartition(3)
    found = {r.word: r for r in spellings.spelling_variants(frame).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in found.items()} == want
    for w, r in found.items():
        while forms[w]:
            w = forms[w]
        assert r.root == w
    assert found["zzzzzz"].root == chain[-1]
    assert spellings.spelling_variants(frame.limit(0)).count() == 0
