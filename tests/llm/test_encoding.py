import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pagesmith.llm import bpe, edit_counts, packing, token_files
from pagesmith.llm.encoder import WordIds, shared_vocabulary, vocabulary_path
from pagesmith.session import stored, work_path


def unpacked(packed):
    return np.frombuffer(bytes(packed), "<u4").tolist()


def test_ids_equal_the_librarys(tokenizer):
    with open(vocabulary_path(), encoding="utf-8") as f:
        vocabulary = f.read()
    models = WordIds(vocabulary), bpe.Bpe(vocabulary)
    rnd, letters = random.Random(1), "aB 's'tT.,Σσςéİ́\n\t　१२Ⅷ½日€ßǅ\x1f\x0b\u0085|"
    for _ in range(2000):
        text = "".join(rnd.choice([*letters, "<|endoftext|>", "the"]) for _ in range(rnd.randint(0, 30)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert [unpacked(m.encode(text.encode())) for m in models] == [expected, expected], text


def test_encode_and_decode(spark, docs, none, ids, tokenizer):
    shared = shared_vocabulary(spark)
    run = lambda df: bpe.decoded(bpe.encoded(df, shared), shared).collect()
    expected = Counter((i, tuple(x), tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids)
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in run(docs)) == expected
    assert run(none) == []


def test_packing_is_a_gapless_cut_of_all_ids(docs, none, ids):
    pieces = packing.pack(docs, length=64, end_id=1).collect()
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in stream:
        assert (p.sequence_id * 64 + p.offset, p.length) == (at, len(p.ids) // 4) and p.offset + p.length <= 64
        at += p.length
    found, current = Counter(), []
    for p in stream:
        current += unpacked(p.ids)
        if p.start + p.length == p.doc_tokens:
            found[p.doc_id, tuple(current)] += 1
            current = []
    assert found == Counter((i, (*x, 1)) for i, x in ids)
    assert packing.pack(none).collect() == []


def test_packed_blocks_round_trip():
    rnd = np.random.default_rng(3)
    for n in (0, 1, 127, 128, 129, 5000):
        for top in (1, 2, 50_000, 2**32):
            values = rnd.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
            values[rnd.random(n) < 0.05] = 2**32 - 1
            assert (token_files.unpack_ids(token_files.pack_ids(values)) == values).all()


def test_token_files_give_back_every_document_in_order(spark, docs, none, ids):
    path = work_path(spark, "test_token_files", fresh=True)
    token_files.write_token_files(docs, path, partitions=3)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(unpacked(r.ids))) for r in rows) == Counter((i, (*x, 1)) for i, x in ids)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ids), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    empty = work_path(spark, "test_token_files", fresh=True)
    token_files.write_token_files(none, empty)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_edited_texts_count_like_new_ones(tokenizer):
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    rnd = random.Random(2)
    for _ in range(300):
        text = "".join(rnd.choice("ab c\n d'é.") for _ in range(rnd.choice([0, 9, 40, 400])))
        counted = edit_counts.CountedText(text, count)
        for _ in range(5):
            start = rnd.randint(0, len(text) + 2)
            end = start + rnd.choice([0, 0, 3, 50])
            new = "".join(rnd.choice("xy z'\n") for _ in range(rnd.choice([0, 1, 5])))
            counted.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert (counted.chars, counted.tokens, counted.text) == (len(text), count(text), text)
            if rnd.random() < 0.3:  # go on from what would be stored
                counted = edit_counts.CountedText(text, count, counted.stored())


def test_masking_edits(spark, docs, none, tokenizer):
    shared = shared_vocabulary(spark)
    made_up = [(1, "write to jo@example.org or 10.0.0.7, call +49 30 1234567 now"), (2, None)]  # made up for the test
    rows = edit_counts.with_leaves(spark.createDataFrame(made_up, "doc_id bigint, text string"), shared)
    one, two = edit_counts.edited(rows, edit_counts.masking_edits, shared).select("*", edit_counts.token_sum("leaves").alias("n")).orderBy("doc_id").collect()
    masked = "write to [EMAIL] or [IP], call [NUMBER] now"
    assert (one.text, one.n_edits, one.n) == (masked, 3, len(tokenizer.encode(masked, add_special_tokens=False).ids))
    assert (two.text, two.n, two.encoded_chars) == (None, 0, 0)
    assert edit_counts.edited(edit_counts.with_leaves(none, shared), edit_counts.masking_edits, shared).collect() == []


def test_stored_leaves_spare_a_second_edit_the_untouched_text(spark, docs, ids, tokenizer):
    shared = shared_vocabulary(spark)
    counted = stored(edit_counts.with_leaves(docs, shared))
    assert Counter((r.doc_id, r.n) for r in counted.select("doc_id", edit_counts.token_sum("leaves").alias("n")).collect()) == Counter(
        (i, len(x)) for i, x in ids
    )
    insert = lambda at, new: F.array(F.struct(F.lit(at).alias("start"), F.lit(at).alias("end"), F.lit(new).alias("text"))).cast(edit_counts.EDITS)
    once = stored(edit_counts.edited(counted.withColumn("e", insert(2, "two new words ")), "e", shared).drop("e"))
    twice = edit_counts.edited(once.withColumn("e", insert(5, "X")), "e", shared).withColumn("n", edit_counts.token_sum("leaves"))
    for r in twice.collect():
        assert r.n == len(tokenizer.encode(r.text, add_special_tokens=False).ids)
        assert r.encoded_chars <= 2 * edit_counts.LEAF_CHARS, "only the words about the edit"
