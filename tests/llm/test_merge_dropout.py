import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from termsmith.llm import merge_dropout
from termsmith.llm.merge_dropout import DropoutEncoder, encode_with_dropout

TEXTS = ["", " ", "Hello  wide world,\nagain and again\t!", "  two before, two after  ", "éàü 漢字 😀 \u0000 x", "unbroken" * 400, "a\n\n b"]


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def encoded(spark, model, texts, **how):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_with_dropout(rows, model, **how).collect()}
    assert all(r.lossless for r in found.values())
    return [found[i].ids for i in range(len(texts))]


def test_without_dropout_ids_are_the_models_own(spark, model):
    assert encoded(spark, model, TEXTS, rate=0) == sentencepiece.SentencePieceProcessor(model_proto=model).encode(TEXTS)


def test_seeds_vary_the_cut_and_the_text_comes_back(spark, model):
    texts = [*TEXTS, "▁ mark▁▁", None, *["the same words everywhere"] * 20]
    first, again, other = (encoded(spark, model, texts, rate=0.3, seed=seed) for seed in (1, 1, 2))
    assert first == again != other
    assert len({tuple(ids) for ids in first[-20:]}) > 1
    assert first[-21] == []


def test_words_merged_alone_are_cut_like_those_merged_side_by_side(model, monkeypatch):
    texts = [*TEXTS, "several words, some extraordinarily  long ones", "ünïcode▁mark"]
    encoder, variants = DropoutEncoder(model, 0.2, 5), np.arange(len(texts) + 2)[2:]
    ids, cuts = encoder.encode(texts, variants)
    monkeypatch.setattr(merge_dropout, "WIDTHS", (2,))
    alone, alone_cuts = encoder.encode(texts, variants)
    assert ids.tolist() == alone.tolist() and cuts.tolist() == alone_cuts.tolist()
