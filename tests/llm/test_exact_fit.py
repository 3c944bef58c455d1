"""Every id lies in one place, and no sequence is wasted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm.exact_fit import TOKENIZER, cut_pieces, place_pieces, plan_sequences
from ridelake.llm.tokens import tokenizer_file


@pytest.mark.parametrize("lengths", [[], [8], [1] * 9, [5, 3, 4, 4, 6, 1, 1, 8], [7, 7, 7, 2], [6, 2, 2, 2, 2, 2], [3] * 5])
def test_plan_uses_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=9) if lengths else np.zeros(9, np.int64)
    plan = plan_sequences(counts)
    used = np.zeros(9, np.int64)
    for times, own in plan:
        assert sum(own) <= 8
        np.add.at(used, list(own), times)
    assert (used == counts).all()


def test_plan_fills_sequences_whatever_the_corpus_size():
    counts = np.bincount(np.random.default_rng(0).lognormal(3, 1, 3000).astype(int).clip(1, 256), minlength=257)
    small, large = plan_sequences(counts), plan_sequences(counts * 1000)
    for plan, times in ((small, 1), (large, 1000)):
        assert sum(n for n, _ in plan) <= -(-int(counts @ np.arange(257)) * times // 256) + 1
    assert len(large) < 2 * len(small)


def test_pieces_hold_all_ids_in_order(spark):
    texts = [(1, "one two three"), (2, ""), (3, None), (4, "word " * 40), (4, "word " * 40), (None, "lost"), (5, "a b c d e f g h i j k l m n o")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("length", F.lit("clash"))
    pieces = cut_pieces(docs, tokenizer_file(TOKENIZER), 1, 16)
    rows = place_pieces(pieces, 16).toPandas()
    assert len(rows) == 11 and (rows.ids.str.len() == rows.length * 4).all()
    ids = {i: np.frombuffer(b"".join(own.sort_values("piece").ids), np.uint32) for i, own in rows[rows.doc_id != 4].groupby("doc_id", dropna=False)}
    assert {len(v) for v in ids.values()} == {4, 1, 2, 16} and all(v[-1] == 1 for v in ids.values())
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 16
    assert rows.sequence_id.nunique() == -(-int(rows.length.sum()) // 16)
