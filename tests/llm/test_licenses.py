"""All repositories, authors and source files in these tests are synthetic."""

import math
import textwrap
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from starloom.llm.license_texts import ALL_RIGHTS_RESERVED, STANDARD_TEXTS
from starloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.prose import create_dataframe, with_conflicting_columns
from tests.tables import assert_same_rows

FILES_SCHEMA = pa.schema(
    {"doc_id": "int64", "repository": "string", "path": "string", "text": "string"}
)
SAMPLE_CODE = "def add(a, b):\n    return a + b\n\n" * 30
MIT = STANDARD_TEXTS["MIT"]
APACHE = STANDARD_TEXTS["Apache-2.0"]


def make_license_header(text):
    return textwrap.indent(
        f"Copyright 2020 Ann Oak.\nAll rights reserved.\n\n{textwrap.fill(text, 72)}\n",
        "# ",
        bool,
    )


def test_classifies_standard_headers_and_notices(spark):
    cases = {
        make_license_header(text) + SAMPLE_CODE: name
        for name, text in STANDARD_TEXTS.items()
    }
    cases |= {
        f"{SAMPLE_CODE}// SPDX-License-Identifier: GPL-2.0-only\n{SAMPLE_CODE}": "GPL-2.0",
        f"{SAMPLE_CODE}Distributed under the MIT licence.": "MIT",
        "Photo licensed under CC BY-NC-SA 4.0\r\n": "CC-BY-NC-SA-4.0",
        "She lost her driving licence under the sofa and asked permission to look for it.": None,
    }
    files_df = create_dataframe(
        spark, FILES_SCHEMA, [(n, str(n), "a.py", text) for n, text in enumerate(cases)]
    )
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "license"), enumerate(cases.values())
    )


def test_similarity_matches_reference_tfidf_cosine(spark):
    rng = Random(1)
    texts = [
        "license " + " ".join(rng.choices("abcdefg" + "xyz" * (n > 3), k=12))
        for n in range(30)
    ]
    term_counts = [Counter([*text.split(), *pairwise(text.split())]) for text in texts]
    doc_freqs = Counter(term for counts in term_counts[:4] for term in counts)

    def compute_tfidf(counts):
        weights = {
            term: (1 + math.log(tf)) * (1 + math.log(4 / (doc_freqs[term] or 4)))
            for term, tf in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tfidf(right)[term]
            for term, weight in compute_tfidf(left).items()
        )

    expected = [
        (n, *max((cosine_similarity(counts, term_counts[t]), str(t)) for t in range(4)))
        for n, counts in enumerate(term_counts)
    ]
    files_df = create_dataframe(
        spark, FILES_SCHEMA, [(n, "r", "a.py", text) for n, text in enumerate(texts)]
    )
    result = scan_licenses(
        files_df, [(str(t), texts[t]) for t in range(4)], min_similarity=0
    )
    assert_same_rows(result.select("doc_id", "similarity", "license"), expected)


@pytest.mark.usefixtures("spread_out")
def test_inherits_license_from_nearest_directory_and_handles_edge_cases(spark):
    no_license = (None, None, None)
    cases = [
        (
            ("one", "LICENSE", f"MIT License\n\nCopyright Ann Oak\n\n{MIT}"),
            ("MIT", "LICENSE", "license_file"),
        ),
        (
            ("one", "COPYING", "All rights reserved."),
            (ALL_RIGHTS_RESERVED, "COPYING", "license_file"),
        ),
        (("one", "./src//deep/a.py", SAMPLE_CODE), ("MIT", "LICENSE", "inherited")),
        (("one", "src/license.py", None), ("MIT", "LICENSE", "inherited")),
        (
            ("one", "src/b.py", SAMPLE_CODE * 1000 + make_license_header(APACHE)),
            ("Apache-2.0", "src/b.py", "header"),
        ),
        (
            ("one", "lib/Licence.txt", APACHE),
            ("Apache-2.0", "lib/Licence.txt", "license_file"),
        ),
        (("one", "lib/x/y.py", ""), ("Apache-2.0", "lib/Licence.txt", "inherited")),
        (
            ("one", "library/y.py", "x" * 500_000 + " license"),
            ("MIT", "LICENSE", "inherited"),
        ),
        (
            ("one", "lib/own/LICENSE", None),
            (UNRECOGNISED, "lib/own/LICENSE", "license_file"),
        ),
        (
            ("one", "lib/own/z.py", SAMPLE_CODE),
            (UNRECOGNISED, "lib/own/LICENSE", "inherited"),
        ),
        (("one", None, SAMPLE_CODE), no_license),
        (("one", None, "Released under the ISC License."), ("ISC", None, "header")),
        (("two", "lib/a.py", "no permission\n" * 20_000), no_license),
        ((None, "LICENSE-MIT", MIT), ("MIT", "LICENSE-MIT", "license_file")),
        ((None, "a.py", SAMPLE_CODE), ("MIT", "LICENSE-MIT", "inherited")),
    ] * 2
    result = scan_licenses(
        with_conflicting_columns(
            create_dataframe(spark, FILES_SCHEMA, [(None, *file) for file, _ in cases])
        )
    )
    assert_same_rows(
        result.drop("similarity"),
        [(None, *file[:2], *expected) for file, expected in cases],
    )


def test_empty_input(spark):
    assert scan_licenses(create_dataframe(spark, FILES_SCHEMA, [])).isEmpty()
