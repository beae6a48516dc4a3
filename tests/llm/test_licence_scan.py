"""Test licence detection. All copyright holders in this file are fictional."""

import random
import textwrap
from importlib import resources

import pytest

from pqrmill.llm.licence_catalogue import load_builtin_catalogue, read_catalogue
from pqrmill.llm.licence_scan import EQUIVALENT_SPELLINGS, find_licences
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    documents,
    make_prose,
    with_clashing_columns,
)


def read_licence_text(name: str) -> str:
    return (
        resources.files("pqrmill.llm")
        .joinpath(f"licence_texts/{name}.txt")
        .read_text("utf-8")
    )


MIT = read_licence_text("MIT")
BSD = read_licence_text("BSD-2-Clause")
BULLETED_BSD = BSD.replace("1. ", " * ").replace("2. ", "(b) ")
CASES = {
    "title and copyright": (
        "MIT License\n\nCopyright (c) 2020 Someone\n\n" + MIT,
        "MIT",
        ["MIT"],
    ),
    "case and wrapping": (textwrap.fill(MIT.upper(), 22), "MIT", ["MIT"]),
    "comment marks": (textwrap.indent("© Someone\n" + MIT, "// "), "MIT", ["MIT"]),
    "quotes and line ends": (
        MIT.replace('"', "”").replace("\n", "\r\n"),
        "MIT",
        ["MIT"],
    ),
    "spellings": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        "MIT",
        ["MIT"],
    ),
    "list labels": (
        "Copyright 1999 Someone\nAll rights reserved.\n" + BULLETED_BSD,
        "BSD-2-Clause",
        ["BSD-2-Clause"],
    ),
    "another word": (MIT.replace("without restriction", "with restriction"), None, []),
    "an added clause": (MIT + "Not for resale.", None, []),
    "notices": (
        "Intro.\nLicensed under CC BY-NC 4.0.\nreleased under the MIT licence",
        None,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    "a header above code": (
        read_licence_text("MPL-2.0_header") + "\nimport this\n",
        None,
        ["MPL-2.0"],
    ),
    "a comment above code": (
        "#!/bin/sh\n"
        + textwrap.indent(f"© 2020 A. B. Cole\n\n{MIT}", "# ", bool)
        + "run\n",
        None,
        ["MIT"],
    ),
    "a block comment": (
        f"/* {BSD} */\n#include <a.h>\n/* b */",
        None,
        ["BSD-2-Clause"],
    ),
    "one line": (
        "Copyright (c) 2020 Some One " + " ".join(MIT.split()),
        "MIT",
        ["MIT"],
    ),
    "terms in a notice": (
        "Copyright (c) 2020 A. Commercial use is forbidden.\n" + MIT,
        None,
        [],
    ),
    "a sentence after a holder": ("© 2020 Someone. Evaluation copy.\n" + MIT, None, []),
    "a version is no label": (
        "Licensed under the GNU General Public License,\nversion\n3.\n",
        "GPL-3.0",
        ["GPL-3.0"],
    ),
    "a mention": ("It was never released under the MIT License.", None, []),
    "a very long text": (make_prose(150_000, 1) + "\nLicense: ISC", None, ["ISC"]),
    "no wording": ("--- !", None, []),
    "empty": ("", None, []),
    "null": (None, None, []),
}


@pytest.fixture(scope="module")
def found(spark):
    docs = documents(spark, enumerate(text for text, *_ in CASES.values()))
    rows = collect_by_doc_id(
        find_licences(with_clashing_columns(docs), load_builtin_catalogue(spark))
    )
    return {name: rows[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_licences(found, name):
    assert (found[name].licence, found[name].licences) == CASES[name][1:]


def test_equivalent_texts_have_same_digest(found):
    equivalent_cases = (
        "case and wrapping",
        "comment marks",
        "quotes and line ends",
        "spellings",
    )
    (digest,) = {found[name].canonical_sha256 for name in equivalent_cases}
    assert digest != found["another word"].canonical_sha256


def test_custom_catalogue_with_ties_and_duplicate_rows(spark, tmp_path):
    for name, text in {
        "B_old": "Do as you like.",
        "A": "do as\nyou like",
        "C": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = read_catalogue(spark, str(tmp_path))
    docs = documents(spark, [(1, "DO AS YOU LIKE"), (1, "DO AS YOU LIKE"), (None, "")])
    result = find_licences(docs, catalogue).orderBy("doc_id").collect()
    assert [(row.doc_id, row.licence) for row in result] == [(None, None), (1, "A")]
    assert find_licences(documents(spark, []), catalogue).isEmpty()


def test_detects_every_builtin_licence_regardless_of_line_wrapping(spark):
    cases = []
    for file in resources.files("pqrmill.llm").joinpath("licence_texts").iterdir():
        name = file.name.removesuffix(".txt")
        text, one_line = read_licence_text(name), " ".join(
            read_licence_text(name).split()
        )
        widths = range(40, 101, 1 if len(text) < 5000 else 12)
        layouts = [
            text,
            one_line,
            *(textwrap.fill(one_line, width) for width in widths),
        ]
        cases += [(layout, name.partition("_")[0]) for layout in layouts]
    docs = documents(spark, enumerate(text for text, _ in cases))
    actual = collect_by_doc_id(find_licences(docs, load_builtin_catalogue(spark)))
    assert [actual[doc_id].licence for doc_id in range(len(cases))] == [
        name for _, name in cases
    ]


def test_reformatted_and_reworded_texts_match_brute_force(spark):
    """Compare against the brute-force reference using a catalogue of synthetic licences."""
    rng = random.Random(0)
    catalogue = {
        f"L{seed}": f"{make_prose(4, seed)} {spelling} {make_prose(seed, -seed - 99)}"
        for seed, spelling in enumerate(EQUIVALENT_SPELLINGS)
    }

    def perturb_word(word: str) -> str:
        word = rng.choice([word, EQUIVALENT_SPELLINGS.get(word, word)])
        variants = [word, word.upper(), f"“{word}”,", f"{word};", f"not {word}", ""]
        return rng.choices(variants, [60, 20, 10, 10, 1, 1])[0]

    def make_paragraph() -> str:
        body = " ".join(map(perturb_word, rng.choice(list(catalogue.values())).split()))
        notice = rng.choice(["", "Copyright (c) 2001 Some Holder.\n"])
        return notice + textwrap.fill(body, rng.choice([30, 72, 999]))

    separators = rng.choices(["\n", "\n\n"], k=300)
    texts = [
        sep.join(make_paragraph() for _ in range(rng.randint(1, 3)))
        for sep in separators
    ]
    catalogue_df = spark.createDataFrame(
        list(catalogue.items()), "licence string, text string"
    )
    actual = collect_by_doc_id(
        find_licences(documents(spark, enumerate(texts)), catalogue_df)
    )
    expected = [
        brute_force.licences(text, catalogue, EQUIVALENT_SPELLINGS) for text in texts
    ]
    assert [
        (actual[i].licence, actual[i].licences) for i in range(len(texts))
    ] == expected
    assert 50 < sum(full_match is not None for full_match, _ in expected) < 150
