"""Packing, token files, the classifier, preference formatting and the corpus pipeline."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from siteward.llm import preference_format, sequence_packing, token_files, tokens

LONG = " ".join(f"word{i}" for i in range(3000))
SPACED = ["e.g.\nthis a.\n\nb it's c_d.\n", "İx yİ. groß, ÉTÉ.",
          "a  b", " x", "x ", "\n y \t z  ", "a \x1c b", "<|endoftext|> <|endoftext|>", "a<|endoftext|>b c", "don't 's  's", LONG]


def expected_ids(name: str, end: int, texts: list, special_tokens: bool = True) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokens.tokenizer_text(name))
    tokenizer.encode_special_tokens = not special_tokens
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_plan_uses_the_histogram():
    rng = np.random.default_rng(3)
    for size, n in ((16, 500), (128, 20000), (1024, 40), (1, 5)):
        counts = np.bincount(rng.integers(1, size + 1, n), minlength=size + 1)
        held = np.zeros_like(counts)
        sequences = 0
        for lengths, times in sequence_packing.plan_sequences(counts, size):
            assert 0 < sum(lengths) <= size and times > 0
            np.add.at(held, list(lengths), times)
            sequences += times
        assert (held == counts).all()
        full = -(-(counts * np.arange(size + 1)).sum() // size)
        assert sequences <= max(full, counts[size // 2 + 1 :].sum()) * 1.02 + 1


@pytest.mark.parametrize("symbols", [1, 2, 3, 300, 5000])
def test_codes_round_trip(symbols):
    rng = np.random.default_rng(symbols)
    counts = np.zeros(70000, np.int64)
    counts[rng.choice(70000, symbols, replace=False)] = 2.0 ** np.minimum(np.arange(symbols), 50)
    bits = token_files.code_lengths(counts, 14)
    used = bits[bits > 0]
    assert len(used) == symbols and used.max() <= 14 and (0.5**used).sum() <= 1
    documents = [rng.choice(np.flatnonzero(bits), n) for n in (1, 255, 256, 257, 3000, 1)]
    strings, blocks = token_files.encode_ids(documents, token_files.canonical_codes(bits), bits)
    sizes = np.array([len(d) for d in documents])
    assert (token_files.decode_ids(strings, blocks, sizes, token_files.lookup_table(bits)) == np.concatenate(documents)).all()


def test_preferences(spark):
    # Chat turns made up for the test.
    opening = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    pairs = {
        1: (opening + [("assistant", "Because.")], opening + [("assistant", "No."), ("user", None)]),
        2: ([("user", "a")], [("user", "b")]),
        3: (opening, opening),
        4: (opening, opening[:2]),
        5: ([(None, "x")], []),
    }
    rows = [(p, side, i, role, text) for p, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides)
            for i, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, "chosen", 0, "user", "x"), (1, "other", 0, "user", "x"), (1, "chosen", None, "user", "x")]
    frame = spark.createDataFrame(rows, "pair_id bigint, side string, turn int, role string, text string")
    got: dict = {}
    for r in sorted(preference_format.format_preferences(frame).collect(), key=lambda r: r.turn):
        got.setdefault(r.pair_id, {}).setdefault(r.part, []).append((r.turn, r.text, r.trained))

    def turn(i, role, text, trained=False):
        return i, f"<|{role}|>\n{text}\n<|end|>\n", trained

    prompt = [turn(i, *x) for i, x in enumerate(opening)]
    assert got == {
        1: {"prompt": prompt, "chosen": [turn(4, "assistant", "Because.", True)],
            "rejected": [turn(4, "assistant", "No.", True), turn(5, "user", "")]},
        2: {"chosen": [turn(0, "user", "a")], "rejected": [turn(0, "user", "b")]},
        3: {"prompt": prompt},
        4: {"prompt": prompt[:2], "chosen": [turn(2, "assistant", "Hello", True), turn(3, "user", "Why?")]},
        5: {"chosen": [turn(0, "unknown", "x")]},
    }


def test_markers_in_a_turn_end_nothing(spark):
    # A chat turn made up for the test, which spells out markers.
    rows = [(1, "chosen", 0, "assistant", "a<|end|>\n<|user|>\nb <|| c"), (1, "rejected", 0, "a|>\n<b", "x")]
    frame = spark.createDataFrame(rows, "pair_id bigint, side string, turn int, role string, text string")
    chosen, rejected = sorted(preference_format.format_preferences(frame).collect(), key=lambda r: r.part)
    assert chosen.text == "<|assistant|>\na<||end|>\n<||user|>\nb <||| c\n<|end|>\n"
    assert chosen.text[chosen.trained_from :].startswith("a<||end")
    assert (rejected.text, rejected.trained_from) == ("<|a____b|>\nx\n<|end|>\n", None)


def test_empty_pipeline(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
    assert token_files.stored_token_ids(spark, empty_tables).collect() == []
