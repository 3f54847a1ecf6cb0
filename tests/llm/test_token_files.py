"""Tests that the range coder and token files round-trip the reference tokenizer's IDs."""

import random
import zlib
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quakelake.llm import queries, range_coder, tokenizing
from quakelake.llm.queries import get_tokenizer_path
from quakelake.llm.token_files import read_manifest, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def expected_token_ids(
    texts, tokenizer_name: str = queries.TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bits_per_id(ids: np.ndarray) -> float:
    alphabet_size = int(ids.max()) + 1
    encoded = range_coder.encode(ids, alphabet_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), alphabet_size), ids)
    return 8 * len(encoded) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 1_024, 1_025, 50_001])
@pytest.mark.parametrize("alphabet", [1, 3, range_coder.ID_LIMIT])
def test_range_coder_round_trips_random_ids(count, alphabet):
    assert bits_per_id(np.random.default_rng(count).integers(alphabet, size=count)) > 0


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 300_000
    # Order 0: only symbol frequencies help, and the entropy is 2 bits.
    assert bits_per_id(rng.geometric(0.5, count) * 100) < 2.3
    # Order 1: IDs are uniformly distributed, but the previous ID determines the next.
    assert bits_per_id(np.resize(rng.permutation(997), count)) < 0.6
    # Order 2: the previous ID leaves 4 bits of entropy; it takes two to determine the next.
    pairs = [
        token_id for a in range(16) for b in range(a, 16) for token_id in sorted({a, b})
    ]
    assert bits_per_id(np.resize([*pairs, 16], count)) < 0.6


def test_range_coder_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        range_coder.encode(np.array([5]), 5)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_KNOWN_BYTES", 100_000)
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r.,'aZ9-é\x85\xa0\u2003\u3000\x1c\x00語",
        "'s",
        "'ll",
        "the",
        "à",
        "\N{KEY}",
    ]
    fragments.append("<|endoftext|>")
    encoder = tokenizing.TextEncoder(Path(get_tokenizer_path(name)).read_text())
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4_000)
    ]
    batches = batched(random_texts, 1_000)
    for texts in [[""], *batches]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected_token_ids(texts, name)


def test_edge_case_rows_round_trip_in_order_across_files_and_blocks(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*EDGE_CASE_ROWS, *[(-n, generate_text(n)) for n in range(40)]]
    output_dir = f"{tmp_path}/the tokens"
    write_tokens(
        documents(spark, rows),
        output_dir,
        get_tokenizer_path(),
        end_id=7,
        block_tokens=600,
    )
    blocks = read_manifest(spark, output_dir).collect()
    assert 1 < len({block.file for block in blocks}) < len(blocks)

    actual = sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    expected = [
        (row[0], [*ids, 7])
        for row, ids in zip(rows, expected_token_ids(text for _, text in rows))
    ]
    assert sorted([(row.doc_id, row.ids) for row in actual], key=str) == sorted(
        expected, key=str
    )

    # Flip one bit to simulate disk corruption.
    corrupt_file = Path(output_dir, blocks[0].file)
    content = bytearray(corrupt_file.read_bytes())
    content[len(content) // 2] ^= 1
    corrupt_file.write_bytes(content)
    with pytest.raises(PythonException, match="is damaged"):
        read_tokens(spark, output_dir).collect()


def test_empty_input_produces_empty_index(spark):
    assert queries.index_written_tokens(documents(spark)).isEmpty()


def test_token_output_query_matches_reference_tokenizer(spark, samples):
    data_dir = f"{samples}/sf0.001"
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    ids_with_eos = [
        np.array([*ids, 2], "<u4") for ids in expected_token_ids(docs["text"])
    ]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = list(
        zip(
            docs["doc_id"],
            offsets,
            map(len, ids_with_eos),
            map(zlib.crc32, ids_with_eos),
        )
    )
    assert sorted(queries.token_output(spark, data_dir).collect()) == expected
