import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from starloom.llm.near_duplicates import NearDuplicateConfig
from starloom.llm.texts import hash_words, iter_text_slices
from tests.llm.prose import words

TEXTS = st.lists(st.text("aAbßé𝄞語1 _.\n\0", max_size=30), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_hashes_match_if_and_only_if_words_match(texts, verbatim):
    hashes = hash_words(pa.array(texts, pa.string()), verbatim)
    expected = [text.split() if verbatim else words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            (word for text_words in expected for word in text_words),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_independent_of_slicing(texts):
    texts = pa.array(texts, pa.string())
    slice_hashes = [
        hash_words(text_slice).values for text_slice in iter_text_slices(texts, 600)
    ]
    assert np.concatenate(slice_hashes).tolist() == hash_words(texts).values.tolist()


def test_preserves_word_boundaries_in_very_long_texts():
    hashes = hash_words(
        pa.array(["", "one three " * 100_000, "x" * 300_000, "one three"])
    )
    assert hashes.lengths.tolist() == [0, 200_000, 1, 2]
    assert hashes[1].tolist() == hashes[3].tolist() * 100_000


def test_verbatim_mode_splits_on_all_unicode_whitespace():
    text = "x".join(chr(code_point) for code_point in range(0xD800))
    assert hash_words(pa.array([text]), verbatim=True).lengths.tolist() == [
        len(text.split())
    ]


def test_verbatim_hash_depends_on_every_byte():
    variants = [
        "a" * before + "b" + "a" * after for before in range(40) for after in range(40)
    ]
    variants += ["\0" * length for length in range(1, 40)] + [
        "x" * 300_000 + suffix for suffix in "yz"
    ]
    hashes = hash_words(
        pa.array(["", " ".join(variants), " \n".join(variants)])[1:], verbatim=True
    )
    assert (
        len(set(hashes[0].tolist())) == len(variants)
        and hashes[0].tolist() == hashes[1].tolist()
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(len(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))[0]))"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    pickled_task = cloudpickle.dumps(NearDuplicateConfig().buckets)
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script],
                input=pickled_task,
                cwd=tmp_path,
                env=environment,
            )
        )
        == 32
    )
