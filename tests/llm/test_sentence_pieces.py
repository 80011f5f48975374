import os
import random
from collections import Counter

import numpy as np
import pytest

from pagesmith.llm import sentence_pieces
from pagesmith.session import ship_package
from tests.llm.conftest import ROWS


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL))


@pytest.fixture(scope="module")
def shared(spark):
    ship_package(spark)
    return sentence_pieces.shared_pieces(spark)


def test_ids_equal_the_librarys(library, shared):
    model = sentence_pieces.Pieces(shared.value)
    rnd = random.Random(1)
    letters = [*"aabcdeinrst'éüßΣİ ,._{²\n\t\r190日本語한▁👍½\0", "    ", "the", "ation", "</s>", "<0x0A>", " {\r"]
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 25))) for _ in range(4000)]
    texts += [" " * n + end for n in range(1, 70) for end in ("", "x", "\n")] + ["ab" * 5000, "日" * 3000]
    for text in texts:
        assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text), text


def test_encode_and_decode(docs, none, library, shared):
    run = lambda df: sentence_pieces.decoded(sentence_pieces.encoded(df, shared), shared).collect()
    expected = Counter((i, tuple(ids := library.encode(t or "")), library.decode(ids)) for i, t in ROWS)
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in run(docs)) == expected
    assert run(none) == []


def test_any_ids_decode(spark, shared, library):
    rows = [(1, [306, 0, 1, 306, 2]), (2, None), (3, []), (4, [3 + 0xE6, 300])]
    found = {r.doc_id: r.text for r in sentence_pieces.decoded(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), shared).collect()}
    assert found == {i: None if ids is None else library.decode(ids) for i, ids in rows}
