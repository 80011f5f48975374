import random
import re
from collections import Counter

import pyarrow as pa

from pagesmith.llm import spelling
from tests.llm.conftest import ROWS


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_of(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: sorted((-n, v) for v, n in counts.items() if one_edit(w, v)) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= 2 * counts[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark, docs, none):
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcé", k=rnd.randint(4, 7))) for _ in range(500)]
    long = ["x" * 62 + "ab" * k + end for k in range(4) for end in ("", "c", "yc", "yd")] + ["acgt" * 5000, "acgt" * 2500 + "a" + "acgt" * 2500]
    texts = [" ".join(rnd.choices(words, weights=range(1, 501), k=400)) for _ in range(15)] + [" ".join(long[i:]) for i in range(len(long))] * 3
    texts += ["ÀÉÎÕÜ Straße STRASSE strasse", None, "", "-.-"] * 3
    rows = spelling.variants(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {tuple(r) for r in rows} == (expected := variants_of(texts)) and len(rows) == len(expected)
    assert {tuple(r) for r in spelling.variants(docs, min_count=1).collect()} >= {("small", None, "small", 2, 0, None)}
    assert spelling.variants(none).collect() == []


def test_keys_cover_every_edit():
    words = ["010", "", None, "22", "0", "1201", "012"]
    own = lambda w: spelling.string_keys(pa.array([w]), 3, edited=False)[0].as_py()[0]
    for word, keys in zip(words, spelling.string_keys(pa.array(words), 3, edited=True).to_pylist()):
        edits = {word} | {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in ["", *"012"] if j <= len(word)} if word else set()
        assert sorted(keys) == sorted(own(e) if e else 0 for e in edits)


def test_long_texts_are_split_between_words(spark, monkeypatch):
    text = " ".join(f"word{'abcdefghij'[i % 10]}" for i in range(1000))
    expected = {(f"word{c}", 100) for c in "abcdefghij"}
    monkeypatch.setattr(spelling, "TEXT_AT_ONCE", 7)
    assert {tuple(r) for r in spelling.word_counts(spark.createDataFrame([(text,)], "text string")).collect()} == expected
