"""Operators on document texts against plain re-computations on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chargewise.llm import language, mixing, quality, simhash, substrings

# key_a, size and spans clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, key_a string, size string, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, nulls, repeated rows, odd white space."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(50)
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [f"{prose(20)}\n{passage} {prose(10)}" for _ in range(6)]
    texts += [texts[0]] * 3 + [texts[41] + " x", f"{passage} {passage}"]
    texts += [None, None, "", " \n\t", "one", "\x0bÉtude no # * | <b>\r\n\r\nÉtude", "spam " * 300, "1 2 3"]
    rows = [(i, t, ["en", None][i % 5 == 0], ["b", "a", "é", None][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, "a text without an id", "en", "a", "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("direct_slots", [1024, 8])
def test_repeated_passages(docs, nothing, monkeypatch, direct_slots):
    monkeypatch.setattr(substrings, "DIRECT_SLOTS", direct_slots)  # 8: as a large corpus, in two steps
    window = 7
    rows = [(r[0], WORD.findall(r[1] or "")) for r in made_up_rows()]
    seen = Counter(tuple(w[i:i + window]) for _, w in rows for i in range(len(w) - window + 1))
    expected = Counter()
    for name, words in rows:
        gone = {k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1
                for k in range(i, i + window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[name, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, substrings.remove_repeats(docs, window, digest=True).collect())) == expected
    assert substrings.remove_repeats(nothing, window).collect() == []


def test_fingerprints_and_groups(docs, nothing):
    rows, prints = made_up_rows(), []
    for r in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in r[1] or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(list)
    for r, g in zip(rows, group):
        smallest[g] += [] if r[0] is None else [r[0]]
    expected = Counter((r[0], f"{p:016x}", min(smallest[g], default=None)) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(nothing).collect() == []


def test_close_pairs_finds_every_pair_within_the_radius():
    import numpy as np
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    values[50:] = values[rng.integers(0, 50, 100)] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    first, size = np.array([0, 80]), np.array([80, 70])
    for radius in (0, 1, 2, 3, 4):
        found = {(int(i), int(j)) for a, b in simhash.close_pairs(values, first, size, radius) for i, j in zip(a, b)}
        assert found == {(i, j) for j in range(150) for i in range(j) if (i < 80) == (j < 80)
                         and int(values[i] ^ values[j]).bit_count() <= radius}


def test_quality_counts(docs, nothing):
    expected = Counter()
    for r in made_up_rows():
        text = r[1] or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(repeated),
                 len(words) < 10 or 100 * len(repeated) > 20 * len(words)] += 1
    found = quality.quality(docs)
    counts = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, counts.collect())) == expected
    assert found.where("base_failed AND kept").count() == 0
    assert quality.quality(nothing).collect() == []


def test_compression_rejects_repetition_and_noise():
    import zstandard
    rng, packer = random.Random(1), zstandard.ZstdCompressor(level=3)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)).encode()
    assert quality.compression(prose, packer)[2]
    assert not quality.compression(b"buy now " * 500, packer)[2]
    assert not quality.compression(rng.randbytes(5000), packer)[2]
    # A repetitive half shows in its chunks although the whole text's ratio is usual.
    assert not quality.compression(prose + b"buy now " * (len(prose) // 8), packer)[2]
    assert quality.compression(b"", packer) == (None, 0.0, True)


def test_compression_judges_the_rest_after_the_last_full_chunk():
    import zstandard
    rng, packer = random.Random(1), zstandard.ZstdCompressor(level=3)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(3000)).encode()
    # Made-up noise, as of an encoded file.
    noise = bytes(rng.choices(range(33, 127), k=3800))
    ratio, bad, kept = quality.compression(prose[:4200] + noise, packer)
    assert quality.in_band(8000, ratio) and bad == 0.5 and not kept
    assert quality.compression(prose[:8000], packer)[1:] == (0.0, True)
    assert quality.compression(noise, packer)[1:] == (1.0, False)
    # A rest of a few bytes says nothing and doesn't outweigh a bad chunk.
    stretch = prose[:3 * 4096] + (noise + noise[::-1])[:4096]
    assert quality.compression(stretch, packer)[1] == quality.compression(stretch + b"the end", packer)[1] == 0.25


def test_texts_that_shrink_more_than_others_of_their_length_are_rejected(spark):
    import zstandard
    rng, packer = random.Random(4), zstandard.ZstdCompressor(level=3)
    made_up = lambda letters, words: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))
    # Prose in two scripts, texts with few letters, one text that has many copies, and a long one without others of its length.
    texts = [made_up("etaoinshrdlucm", 400) for _ in range(150)] + [made_up("еоаинтсрвлкмдп", 400) for _ in range(150)]
    texts += [made_up("etaoi", 400) for _ in range(9)] + [made_up("etaoins", 400)] * 200 + [made_up("etaoi", 60_000), None]
    size = lambda t: len(t.encode())
    ratio = {t: len(packer.compress(t.encode())) / size(t) for t in texts if t}
    kind = lambda t: (math.floor(2 * math.log2(size(t))), round(4 * size(t) / len(t)))
    base = {t: quality.compression(t.encode(), packer)[2] for t in ratio}

    def expected(text: str) -> bool:
        like = sorted({(size(t), ratio[t]) for t in ratio if base[t] and kind(t) == kind(text)}, key=lambda x: x[1])
        if len(like) < 50:
            return base[text]
        low, middle, high = (like[math.ceil(q * len(like)) - 1][1] for q in (0.25, 0.5, 0.75))
        return base[text] and (middle - max(2 * (high - low), 0.02) <= ratio[text] <= middle + max(4 * (high - low), 0.05))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept for r in quality.quality(docs).collect()}
    assert [found[i] for i in range(len(texts) - 1)] == [expected(t) for t in texts[:-1]]
    assert all(found[i] for i in range(300)) and not any(found[i] for i in range(300, 309)) and not found[len(texts) - 1]


def test_mix_reaches_its_targets(docs, nothing):
    rows = mixing.mix(docs, keep=["doc_id", "source"]).collect()
    sizes, weights = Counter(), {"a": 3, "b": 1, "é": 2, None: 3}
    for r in made_up_rows():
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    # Clamp full sources and share the excess out, again and again.
    budget, targets, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        total = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 2 * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if targets[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken, longest = Counter(), Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], 3 * r["size"])
    assert len(rows) == len(made_up_rows())
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs, keep=["doc_id", "source"]).collect()))
    assert mixing.mix(nothing).collect() == []


def test_sources_that_fill_up_at_the_same_level(spark):
    def targets(*sources: tuple, budget: float = 1.5) -> dict:
        table = spark.createDataFrame(sources, "source string, source_size long, weight double")
        return {r.source: r.target for r in mixing.water_fill(table, budget).collect()}

    assert targets(("a", 3, 3.0), ("b", 1, 1.0)) == pytest.approx({"a": 4.5, "b": 1.5})
    # One source is full, three tie above it.
    assert targets(("a", 10, 1.0), (None, 10, 1.0), ("b", 1, 1.0), ("c", 20, 2.0)) == pytest.approx(
        {"b": 2, "a": 59.5 / 4, None: 59.5 / 4, "c": 59.5 / 2})
    assert targets(("a", 3, 3.0), ("b", 1, 1.0), budget=2.0) == pytest.approx({"a": 6, "b": 2})


LANGUAGES = {"aa": "kamo tiri nesa pulo viko rata", "bb": "schtag wurf klenz brott zwirk ohm",
             "cc": "дом река лес поле снег гора"}


def test_languages_of_held_out_and_mixed_texts(spark, nothing):
    rng = random.Random(2)
    prose = lambda lang, n: " ".join(rng.choices(LANGUAGES[lang].split(), k=n))
    labelled = [(i, prose(lang, 30), lang) for i, lang in enumerate(list(LANGUAGES) * 20)]
    model = language.train(spark.createDataFrame(labelled + [(99, None, "aa"), (98, "x", None)],
                                                 "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    texts = [(0, prose("aa", 12) + " " + prose("bb", 8), "x"), (1, prose("cc", 5), "x"), (2, None, "x"), (3, "", "x"),
             (4, "12 34 !", "x"), (5, prose("bb", 40), None), (5, prose("bb", 40), None)]
    found = language.identify(spark.createDataFrame(texts, "doc_id long, text string, identified string"), model,
                              with_spans=True).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [
        (0, "aa"), (1, "cc"), (2, "und"), (3, "und"), (4, "und"), (5, "bb"), (5, "bb")]
    mixed = next(r for r in found if r.doc_id == 0)
    assert [tuple(s) for s in mixed.spans] == [(0, 12, "aa"), (12, 20, "bb")]
    assert mixed.score == pytest.approx(0.6)
    untrained = language.train(nothing)
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(texts, "doc_id long, text string, x string"),
                                                   untrained).collect()} == {"und"}
    assert language.identify(nothing, model).collect() == []


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    for languages, penalty in ((1, 1.0), (3, 0.5), (3, 2.0)):
        lengths = [4, 0, 6, 1]
        first = np.append(0, np.cumsum(lengths))
        scores = rng.standard_normal((sum(lengths), languages)).astype(np.float32)
        path = language.best_path(scores, first, penalty)
        for start, end in zip(first, first[1:]):
            worth = lambda p: (sum(scores[start + i, x] for i, x in enumerate(p))
                               - penalty * sum(a != b for a, b in zip(p, p[1:])))
            assert tuple(path[start:end]) == max(itertools.product(range(languages), repeat=int(end - start)), key=worth)
    many = np.zeros((5, 300), np.float32)
    many[:, 280] = 1
    assert language.best_path(many, np.array([0, 5]), 2.0).tolist() == [280] * 5


def test_languages_in_scripts_that_are_not_listed(spark):
    rng = random.Random(4)
    words = {"en": "tree house river field snow hill", "ta": "மரம் வீடு ஆறு வயல் பனி மலை", "te": "చెట్టు ఇల్లు నది పొలం మంచు కొండ",
             "am": "ዛፍ ቤት ወንዝ ሜዳ በረዶ ኮረብታ"}
    prose = lambda lang, n: " ".join(rng.choices(words[lang].split(), k=n))
    schema = "doc_id string, text string, lang string"
    model = language.train(spark.createDataFrame([(str(i), prose(lang, 30), lang)
                                                  for i, lang in enumerate(list(words) * 20)], schema))
    texts = [(lang, prose(lang, 12), None) for lang in words]
    texts += [("te+en", prose("te", 9) + " river", None), ("te+ta", prose("te", 12) + " " + prose("ta", 8), None),
              ("und", "१२ € ، 34 🙂 ×", None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(texts, schema), model).collect()}
    assert {name: r.lang_pred for name, r in found.items()} == {
        **{lang: lang for lang in words}, "te+en": "te", "te+ta": "te", "und": "und"}
    assert all(found[lang].score == 1 for lang in words)
    assert found["te+en"].score >= 0.9 and found["te+ta"].score == pytest.approx(0.6)
