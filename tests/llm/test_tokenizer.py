"""Tests for the DataFrame lattice tokenizer against SentencePiece and brute-force segmentation."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from signupsieve.llm import queries
from signupsieve.llm.long_words import segment_long_words
from signupsieve.llm.piece_lattice import segment_words
from signupsieve.llm.pieces import DEFAULT_MODEL_FILE, Piece, load_piece_model
from signupsieve.llm.tokenizer import decode, encode
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    random_words,
    read_source_table,
)
from tests.support import make_df, get_physical_plan


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE)
    )


@pytest.mark.parametrize("dictionary_bytes", [0, 20_000, 10**8])
def test_piece_ids_match_sentencepiece(spark, model, library, dictionary_bytes):
    rng = random.Random(0)
    random_texts = [
        "".join(p.text for p in rng.choices(model.pieces, k=20)) for _ in range(500)
    ]
    char_runs = [char * length + "end" for char in " -a\r" for length in range(1, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        " ".join(random_words(0, 100_000)),
    ]
    docs = make_documents(spark, texts)
    rows = encode(
        docs.union(docs), model, max_dictionary_bytes=dictionary_bytes
    ).collect()
    assert len(rows) == 2 * len(texts) and all(row.decodes_back for row in rows)
    for row in rows:
        expected = None if row.text is None else library.encode(row.text)
        assert row.piece_ids == expected, repr(row.text)


@pytest.mark.parametrize("dictionary_bytes", [0, 10**8])
def test_long_runs_without_split_points_match_sentencepiece(
    spark, model, library, dictionary_bytes
):
    rng = random.Random(2)
    texts = [
        char * length for char in " -aé" for length in (255, 256, 257, 300, 513, 3000)
    ]
    texts += ["acgt" * 200, "before " + "=" * 1000 + " after"]
    texts += [
        "".join(rng.choices(alphabet, k=50_000)) for alphabet in ("acgt", "оеант")
    ]
    rows = collect_sorted(
        encode(
            make_documents(spark, texts), model, max_dictionary_bytes=dictionary_bytes
        )
    )
    assert len(rows) == len(texts)
    assert [
        row.doc_id for row in rows if row.piece_ids != library.encode(row.text)
    ] == []


def test_encode_decode_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "the sign ▁ itself",
        " lead and trail ",
        "é" * 20_000,
        " " * 5000,
    ]
    encoded = encode(make_documents(spark, texts), model)
    rows = collect_sorted(encoded.select("doc_id", decode("piece_ids", model)))
    assert [text for _, text in rows] == texts


def test_decode_tolerates_control_symbols_and_invalid_ids(spark, model, library):
    ids = [
        [1, *library.encode("Hi"), 2],
        [-1, 10**6, None],
        [model.byte_ids[0xC3]],
        [],
        None,
    ]
    texts = [
        text
        for (text,) in make_df(spark, ids=ids).select(decode("ids", model)).collect()
    ]
    assert texts == ["Hi", "�" * 3, "�", "", None]


def likeliest(word, scores):
    paths = [
        [*likeliest(word[:start], scores), word[start:]]
        for start in range(len(word))
        if word[start:] in scores
    ]
    return max(paths, key=lambda path: sum(map(scores.get, path)), default=[])


def merged(word, scores):
    pieces = list(word)
    while candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        best_idx = max(candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[best_idx : best_idx + 2] = [pieces[best_idx] + pieces[best_idx + 1]]
    return pieces


@pytest.mark.parametrize("method", [segment_words, segment_long_words])
@pytest.mark.parametrize("segment", [likeliest, merged])
def test_segmentation_matches_reference_for_random_scores_with_ties(
    spark, model, segment, method
):
    rng = random.Random(1)

    def random_strings(count, max_length):
        return {
            "".join(rng.choices("abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    scores = {
        text: -float(rng.randint(1, 9)) for text in sorted(random_strings(300, 5))
    }
    pieces = tuple(
        Piece(300 + i, text, score) for i, (text, score) in enumerate(scores.items())
    )
    synthetic_model = replace(model, pieces=pieces, merges_pairs=segment is merged)
    words = make_df(spark, word=list(random_strings(1500, 10)))
    for word, ids in method(words, synthetic_model, 4).collect():
        assert [pieces[piece_id - 300].text for piece_id in ids] == segment(
            word, scores
        )


def test_edges_are_grouped_without_extra_shuffle(spark, model, capsys):
    plan = get_physical_plan(
        segment_words(make_df(spark, word=["a", "b"]), model, 4), capsys
    )
    assert plan.count("hashpartitioning(word") == 1 and "Python" not in plan


def test_job_encodes_every_document(spark, small_data, library):
    rows = collect_sorted(queries.encoded_documents(spark, small_data))
    expected = library.encode(
        list(read_source_table(small_data, "documents").sort_values("doc_id").text)
    )
    assert [row[1:] for row in rows] == [(ids, len(ids), True) for ids in expected]
