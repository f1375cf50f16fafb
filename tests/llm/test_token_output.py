import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayledger.llm import tokenizing
from stayledger.llm.token_files import BLOCK_IDS, TokenReader, TokenWriter, pack, unpack
from stayledger.llm.token_output import read_token_ids, write_token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips_at_every_width(bits):
    for count in (0, 1, 7, 8, 9, 131):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, dtype=np.uint32)
        packed_int = sum(int(value) << bits * i for i, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("count", [2 * BLOCK_IDS, 2 * BLOCK_IDS + 5])
def test_token_reader_reads_arbitrary_ranges(count):
    ids = np.arange(count, dtype=np.uint32) * 7 % 2**13
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, 13)
    writer.add([5, None], ids[:100], np.array([3, 100]))
    writer.add([0], ids[100:], np.array([count - 100]))
    writer.finish()
    buffer = stream.getvalue()

    reader = TokenReader(pa.BufferReader(buffer))
    assert reader.doc_ids.to_pylist() == [5, None, 0]
    assert reader.document(1).tolist() == ids[3:100].tolist()
    for start, stop in (
        (0, 0),
        (0, count),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (count, count),
    ):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.read(0, count + 1)
    with pytest.raises(ValueError, match="not a whole file"):
        TokenReader(pa.BufferReader(buffer[:-1]))


@pytest.mark.parametrize(
    "name, end_id, bits", [(BY_WORD, 2, 16), (BY_BYTE, 70_000, 17)]
)
def test_token_ids_round_trip_for_every_document(
    spark, tokenizer_dir, tmp_path, monkeypatch, nothing_is_few, name, end_id, bits
):
    monkeypatch.setattr(tokenizing, "CHUNK_SIZE", 1000)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 300)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(seed, 60) for seed in range(60)),
    ]
    rows = [(40 - i, text) for i, text in enumerate(texts)]
    rows += [(None, "no id"), (3, "same id"), (3, "same id")]
    output_dir = str(tmp_path / "token ids")
    tokenizer_file = f"{tokenizer_dir}/{name}"
    docs = with_colliding_columns(table(spark, rows))
    write_token_ids(
        docs, output_dir, tokenizer_file, end_id, name == BY_WORD, file_tokens=800
    )
    files = sorted(Path(output_dir, "ids").iterdir())
    # Simulate a partial file left by a lost executor.
    Path(output_dir, "ids", "000000-0000-unfinished.bin").write_bytes(b"half")

    actual = read_token_ids(spark, output_dir).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_file).encode
    assert sorted_tuples((row.doc_id, row.ids) for row in actual) == sorted_tuples(
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    for row in actual:
        assert (row.n_tokens, row.ids_crc32) == (
            len(row.ids),
            zlib.crc32(np.array(row.ids, "<u4")),
        )
    assert len(files) > 4 and TokenReader(pa.memory_map(str(files[0]))).bits == bits
    with pytest.raises(FileExistsError):
        write_token_ids(docs, output_dir, tokenizer_file, end_id)


def test_per_word_encoding_matches_whole_text_encoding(spark, tokenizer_dir):
    encoder = tokenizing.Encoder(spark, f"{tokenizer_dir}/{BY_WORD}", 2)
    fragments = st.text(max_size=5) | st.sampled_from(
        [*".,e \n\x0b^'sΣ\u0301", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=3))
    def assert_encodings_match(texts):
        assert encoder.encode_by_word(pa.array(texts)) == encoder.encode_whole(texts)

    assert_encodings_match()


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(
    spark, tokenizer_dir, tmp_path
):
    with pytest.raises(ValueError, match="encodes white space"):
        write_token_ids(
            table(spark, []), str(tmp_path), f"{tokenizer_dir}/{BY_BYTE}", 2, True
        )


def test_empty_input_writes_empty_manifest(spark, tokenizer_dir, tmp_path):
    write_token_ids(table(spark, []), str(tmp_path), f"{tokenizer_dir}/{BY_WORD}", 2)
    assert read_token_ids(spark, str(tmp_path)).collect() == []
