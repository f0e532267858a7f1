"""Encoding, record files, flat files and packing against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridcast.llm.encoding import TextEncoder
from gridcast.llm.packing import best_fit, pack_documents
from gridcast.llm.token_records import frame, read_records, records, write_index, write_records
from gridcast.llm.token_scan import count_tokens

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
# Made up for these tests: blanks of all kinds, marks, digits, letters beyond Latin-1 and a special token's name.
TEXTS = ["", None, "a", " a", "a ", "  a  b", "A\tb  c", "One.\nTwo\n\nthree \n four", "don't can't 's 12,5 x1y", "É Straße. İx ŉ",
         "<|endoftext|> a<|endoftext|>", "a\u2003 b\u00a0 c", "é a \u0301b", "x ' s", "word " * 3000, "\u4f60\u597d world", "a" * 5000]


def direct(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoding_equals_the_tokenizer(path):
    ids, counts = TextEncoder(path).encode(pa.array(TEXTS))
    ends = np.cumsum(counts)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [direct(path, t) for t in TEXTS]


def test_record_files_round_trip(spark, tmp_path):
    rows = [(50 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (7, "again", "x"), (7, "again", "x")]
    write_records(spark.createDataFrame(rows, "doc_id long, text string, start string"), str(tmp_path), BYTES)
    index = write_index(spark, str(tmp_path))
    found = sorted(index.collect(), key=lambda r: (r.file, r.offset))
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.id for r in found] == [r[0] for r in rows]
    ids = [[*direct(BYTES, r[1]), 0] for r in rows]
    assert [(r.n_tokens, r.ids_crc32) for r in found] == [(len(x), crc(x)) for x in ids]
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    some = read_records(spark, str(tmp_path), index.where("id in (7, 50, 41)")).collect()
    assert sorted((r.id, len(r.ids)) for r in some) == sorted((r[0], len(x)) for r, x in zip(rows, ids) if r[0] in (7, 50, 41))


def test_damage_is_noticed():
    data = bytearray(frame(3, np.arange(9, dtype="<u2")) + b"\n")
    assert [(at, i, ids.tolist()) for at, i, ids in records(memoryview(data))] == [(0, 3, list(range(9)))]
    for place in (2, 9, 15, len(data) - 3):
        broken = bytearray(data)
        broken[place] ^= 1
        with pytest.raises(ValueError):
            list(records(memoryview(broken)))


def test_flat_files_are_cut_at_separators_over_blocks_and_files(spark, tmp_path):
    draw = np.random.default_rng(2)
    ids = draw.integers(0, 30, 4000).astype("<u2")
    ids[1000:1700] = 5  # one document over many blocks and two files
    for number, part in enumerate(np.split(ids, [400, 1300, 1301, 2500])):
        part.tofile(tmp_path / f"part-{number:05d}")
    (tmp_path / "part-00009").touch()
    found = sorted((r.start, r.n_tokens) for r in count_tokens(spark, str(tmp_path), 7, block_ids=64).collect())
    ends = np.flatnonzero(ids == 7) + 1
    assert found == list(zip([0, *ends[:-1].tolist()], np.diff(np.append(0, ends)).tolist()))


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in lengths:
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return len(rooms)


def test_best_fit_opens_as_many_sequences_as_a_plain_search():
    draw = np.random.default_rng(4)
    for capacity in (10, 64, 100):
        lengths = np.sort(draw.integers(1, capacity + 1, 300))[::-1]
        sequence, offset = best_fit(lengths, capacity)
        assert len(np.unique(sequence)) == plain_best_fit(lengths.tolist(), capacity)


def test_packing_is_gapless_and_whole(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, " a", 1)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int"), WORDS, 128).collect()
    ids = {i: [*direct(WORDS, t), 0] for i, t, _ in rows}
    assert sum(r.length for r in found) == sum(len(ids[i]) for i, _, _ in rows)
    for r in found:
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        assert r.start == 128 * r.piece and (r.length == 128 or r.start + r.length == len(ids[r.doc_id]))
    for number in {r.sequence_id for r in found}:
        end = 0
        for r in sorted((r for r in found if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 128


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, WORDS).count() == 0
    write_records(empty, str(tmp_path), BYTES)
    assert write_index(spark, str(tmp_path)).count() == 0
