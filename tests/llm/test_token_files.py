import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from termsmith.llm import token_files
from termsmith.llm.token_files import TokenFile, read_token_files, write_token_files

TEXTS = [None, "", " ", "It's 2,500 straße!\n\nÉté  <|endoftext|>a", "é ́x ΣΑΣ Σ", "tab\there " * 3, "long words " * 5000, "İstanbul x"]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def expected(definition, rows):
    tokenizer, start = Tokenizer.from_str(definition), 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        yield doc_id, start, zlib.crc32(ids)
        start += len(ids) // 4


def test_files_give_back_the_ids_of_whole_texts(spark, definition, tmp_path, monkeypatch):
    rows = [(1000 - i, TEXTS[i % len(TEXTS)]) for i in range(50)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, start int").repartition(3)
    files = write_token_files(documents, definition, str(tmp_path / "tokens"))
    assert sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in read_token_files(files).collect()) == [*expected(definition, rows)]
    first = TokenFile(files.orderBy("shard").first().path)
    assert np.frombuffer(first.ids(0), "<u4")[-1] == 2


def test_mixes_of_marks_case_and_control_tokens(definition):
    draw = random.Random(5)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "<|", "|>", "endoftext", "It's", "'S", "'", "É", "e\u0301", "ß", "ΑΣ", "7", "%%%", "?!", ",", ".", " ", " ", "\n", "\t", "\u00a0", "ab", "Z", "\x01", "\x1c", "\u0301"]
    texts = ["<|ENDOFTEXT|>abc", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5000))]
    tokenizer = Tokenizer.from_str(definition)
    for text, ids in zip(texts, token_files.WordEncoder(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_documents_fill_several_frames_and_damage_is_noticed(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_FRAME_IDS", 10)
    writer = token_files.TokenFileWriter()
    long, short = np.arange(95, dtype="<u4").tobytes(), np.arange(3, dtype="<u4").tobytes()
    writer.add(None, long)
    writer.add(7, short)
    path = tmp_path / "x.tokens"
    writer.write(str(path), 0)
    file = TokenFile(str(path))
    assert (file.ids(0), file.ids(1)) == (long, short)
    whole = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(path.read_bytes())
    assert whole.endswith(long + short)
    data = bytearray(path.read_bytes())
    data[int(file.offsets[-2]) + 12] ^= 1
    path.write_bytes(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFile(str(path)).ids(1)


def test_empty_table(spark, definition, tmp_path):
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition, str(tmp_path / "tokens"))
    assert read_token_files(files).count() == 0
