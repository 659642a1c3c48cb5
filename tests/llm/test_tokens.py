"""Token counts, token files and packing against the tokenizer itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.elias_fano import EliasFano, pack
from shoplake.llm.packing import cut_documents, pack_pieces, pack_texts, plan_sequences
from shoplake.llm.token_counts import count_tokens
from shoplake.llm.token_files import read_token_files, write_token_files
from shoplake.llm.tokenizer import tokenizer_path

# Invented texts: odd white space, special strings, no text, a very long one, repeats.
ROWS = [
    (5, "a  b\n \nc\t d "), (1, None), (2, ""), (9, "x<|endoftext|> y"), (3, " "), (4, "don't  日本語 　 ñandú 12,000"),
    (7, "lorem ipsum " * 3000), (8, "z" * 5000), (6, "a  b\n \nc\t d "), (5, "a  b\n \nc\t d "), (None, "no id"),
]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_and_cache(documents, scratch, ids):
    docs = documents(ROWS)
    for _ in range(2):  # the second run finds every count in the cache
        got = count_tokens(docs, tokenizer_path(), scratch).collect()
        want = [(i, len((t or "").encode()), len(ids(t))) for i, t in ROWS]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), tokenizer_path(), scratch).count() == 0


def test_other_tokenizers(documents, scratch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(ROWS[:6]), path, scratch).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in ROWS[:6]}


def test_token_files_round_trip(spark, documents, scratch, ids):
    write_token_files(documents(ROWS), tokenizer_path(), f"{scratch}/files", end_id=0)
    got = [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, f"{scratch}/files").collect()]
    want, start = [], 0
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        want.append((i, start, len(ids(text)) + 1, ids(text) + [0]))
        start += len(ids(text)) + 1
    assert sorted(got, key=lambda r: r[1]) == want


def test_token_files_are_read_by_several_tasks(spark, documents, scratch):
    docs = documents([(i, f"text {i} " * 50) for i in range(400)]).repartition(8)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shards = write_token_files(docs, tokenizer_path(), f"{scratch}/files", end_id=0).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    back = read_token_files(spark, f"{scratch}/files")
    assert shards > 1 and back.select(F.spark_partition_id()).distinct().count() == shards


def test_token_files_of_nothing(spark, documents, scratch):
    write_token_files(documents([]), tokenizer_path(), f"{scratch}/files", end_id=0)
    assert read_token_files(spark, f"{scratch}/files").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(1000)), np.cumsum(np.arange(3000) % 97).tolist(), [0] * 600 + [10**12]])
def test_elias_fano(values):
    coded = EliasFano(pack(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(values))] == values
    assert all(coded.part(i, j).tolist() == values[i:j] for i in range(0, len(values), 97) for j in range(i, len(values) + 1, 89))


def test_packing(documents, ids):
    pieces = cut_documents(documents(ROWS), tokenizer_path(), 64, 2)
    placed = pack_pieces(pieces, 64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert np.frombuffer(b"".join(p for _, _, p in sorted(texts[7])), "<u4").tolist() == ids(dict(ROWS)[7]) + [2]
    assert all(len(p) == 4 * 64 for piece, _, p in texts[7] if piece)
    assert len(sequences) <= -(-sum(r.length for r in placed) // 64) + 1


def test_sequences_can_be_built_from_packed_texts(documents, ids):
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in pack_texts(documents(ROWS), max_tokens=64).collect():
        sequences[r.sequence_id].append((r.offset, np.frombuffer(r.ids, "<u4").tolist()))
        texts[r.doc_id].append((r.piece, r.ids))
    for parts in sequences.values():
        built = []
        for offset, part in sorted(parts):
            assert offset == len(built)
            built += part
        assert len(built) <= 64
    assert sum(len(p) for parts in sequences.values() for _, p in parts) == sum(len(ids(t)) + 1 for _, t in ROWS)
    assert np.frombuffer(b"".join(p for _, p in sorted(texts[7])), "<u4").tolist() == ids(dict(ROWS)[7]) + [2]


def test_plan_weighs_all_capacities():
    plan = plan_sequences({80: 1, 40: 2, 10: 1}, 100, 3, 1000.0, cost=lambda tokens: 1.0)
    assert plan[-1] == (10, 0, 1, 1, 80)  # both sequences have room for 20 tokens, the second for one piece only


def test_plan_keeps_all_capacities():
    counts = {50: 3, 30: 7, 10: 40, 1: 9}
    for rule in ("norm", "dot"):
        plan = plan_sequences(counts, 100, 4, 4000.0, weights=(1.0, 0.5, 0.5), rule=rule)
        held = defaultdict(list)
        for length, _, n, sequence, _ in plan:
            for s in range(sequence, sequence + n):
                held[s].append(length)
        assert sum(map(len, held.values())) == sum(counts.values())
        assert all(sum(v) <= 100 and len(v) <= 4 and sum(x * x for x in v) <= 4000 for v in held.values())
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, 100, 4, 1e9)
