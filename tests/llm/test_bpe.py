"""Test chunked encoding against full-text encoding. The garbled texts are synthetic."""

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm import chunking, queries
from loadledger.llm.bpe import decode_documents, encode_documents
from loadledger.llm.encoder import Encoder
from loadledger.llm.tables import default_tokenizer_path
from tests.llm.corpora import (
    as_on_a_cluster,
    run_corpus_sql,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

SPACES = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{EN QUAD}",
    "\N{ZERO WIDTH SPACE}",
]
TEXT_FRAGMENTS = [
    *SPACES,
    *"the ing A İ Σ ß e 's ' 12 . ^ 東 📦 <|endoftext|> <|".split(),
    "\N{COMBINING ACUTE ACCENT}",
    "\0",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None)
@given(
    parts=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60),
    cuts=st.sets(st.integers(0, 90), max_size=12),
)
def test_encoding_is_independent_of_chunk_boundaries(tokenizer, encoder, parts, cuts):
    text = "".join(parts)
    bounds = pairwise(sorted(cut for cut in cuts if cut <= len(text)))
    encoded_chunks = [
        (start, stop, encoder.encode(text[start:stop]))
        for start, stop in bounds
        if start % 3
    ]
    assert (
        encoder.encode_around(text, encoded_chunks).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_small_batches_and_full_cache_preserve_token_ids(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr("loadledger.llm.encoder._CHARS_AT_ONCE", 5)
    monkeypatch.setattr("loadledger.llm.encoder._REMEMBERED_CHARS", 50)
    text = "".join(random.Random(9).choices(TEXT_FRAGMENTS, k=2_000))
    assert (
        encoder.encode_around(text, []).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_chunk_boundaries_are_content_defined(monkeypatch):
    def split_into_chunks(text):
        return [text[start:stop] for start, stop in chunking.chunk_bounds(text, 64)]

    passage = generate_text(random.Random(10), 2_000)
    passage_chunks = split_into_chunks(passage)
    assert (
        "".join(passage_chunks) == passage
        and 50 < len(passage) / len(passage_chunks) < 100
    )
    assert set(passage_chunks[2:-2]) <= set(
        split_into_chunks(f"Some other beginning. {passage} And an end.")
    )
    monkeypatch.setattr(chunking, "_CHARS_AT_ONCE", 100)
    assert split_into_chunks(passage) == passage_chunks


def test_round_trip_matches_full_text_encoding_and_shuffles_text_once(
    spark, path, tokenizer, capsys
):
    rng = random.Random(11)
    passage = "".join(rng.choices(TEXT_FRAGMENTS, k=1_500))
    rows = [
        (n, generate_text(rng, n) + passage + generate_text(rng, 9)) for n in range(40)
    ] + make_edge_case_documents(100)
    rows += [
        (n, "".join(random.Random(0).choices("東京大阪", k=20_000))) for n in (200, 201)
    ]
    with as_on_a_cluster(spark):
        round_trip_df = decode_documents(
            encode_documents(make_documents_df(spark, rows), path, chunk_chars=64), path
        )
        actual = round_trip_df.collect()
    reference_encodings = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in reference_encodings
    ]
    assert sort_rows(
        (row.doc_id, row.token_ids, row.decoded) for row in actual
    ) == sort_rows(expected)
    assert all(
        row.shared_chars > 0.8 * len(passage)
        for row in actual
        if row.doc_id in range(40)
    )
    round_trip_df.explain()
    assert "ReusedExchange [key" in capsys.readouterr().out


def test_decodes_edge_case_token_ids_and_encodes_empty_input(spark):
    rows = [(1, None, "x"), (2, [], "x"), (3, [None, -1, 49407, 10**6], "x")]
    token_ids_df = table(spark, rows, "n int, token_ids array<int>, decoded string")
    decoded_df = decode_documents(token_ids_df, default_tokenizer_path())
    assert sorted(decoded_df.columns) == sorted(token_ids_df.columns)
    assert dict(decoded_df.select("n", "decoded").collect()) == {
        1: "",
        2: "",
        3: "<|endoftext|>",
    }
    assert (
        encode_documents(
            make_documents_df(spark, []), default_tokenizer_path()
        ).collect()
        == []
    )


def test_rejects_tokenizer_with_prepend_normalizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    (tmp_path / "prepending.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="independently"):
        encode_documents(
            make_documents_df(spark, []), str(tmp_path / "prepending.json")
        )


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for row in run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                compute_digest(" ".join(map(str, ids))),
                compute_digest(decoded),
            )
        )
    assert (
        sorted(
            queries.token_round_trip(spark, sample_dir).drop("shared_chars").collect()
        )
        == expected
    )
