"""Catalogue of known licence texts and notices (`licence`, `text`), keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A one-line notice is one of these prefixes followed by a licence name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)
_LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Zlib": ["zlib License"],
    "Apache-2.0": [
        "Apache License 2.0",
        "Apache License, Version 2.0",
        'Apache License, Version 2.0 (the "License")',
    ],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "Unlicense": [],
}
_LICENCES_WITH_TITLE = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _entries() -> Iterator[tuple[str, str]]:
    names = _LICENCE_NAMES | {
        f"CC-{code}-4.0": [f"Creative Commons {terms} 4.0 International License"]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    }
    titles = {
        licence: [
            f"{article} {name}"
            for name in (licence, *aliases)
            for article in ("", "the", "a")
        ]
        for licence, aliases in names.items()
    }
    for licence, variants in titles.items():
        yield from (
            (licence, f"{prefix} {title}")
            for prefix in _NOTICE_PREFIXES
            for title in variants
        )
    yield "LicenseRef-all-rights-reserved", "All rights reserved."
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt").partition("_")[0]
        body = file.read_text(encoding="utf-8")
        yield licence, body
        if file.name.removesuffix(".txt") not in _LICENCES_WITH_TITLE:
            yield from ((licence, f"{title}\n\n{body}") for title in titles[licence])


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load the bundled licences and file headers, with and without titles, and common notices."""
    return spark.createDataFrame(pa.table(list(zip(*_entries())), ["licence", "text"]))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<licence>.txt` and `<licence>_<variant>.txt` files from a folder, such as SPDX's."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    licence = F.regexp_replace("_metadata.file_name", r"(_.*)?\.txt$", "")
    return files_df.select(licence.alias("licence"), F.col("value").alias("text"))
