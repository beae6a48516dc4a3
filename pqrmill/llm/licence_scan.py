"""Recognising licences by the digest of their canonical form, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.documents import DOC_KEY, add_doc_key, text_or_empty
from pqrmill.scaling.columns import with_columns_once
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import materialize

MAX_BROADCAST_DIGESTS = 200_000

# Spellings that the SPDX matching guidelines hold equivalent, each with the one that stands for it.
# They are replaced once spaces are gone, which already unites "sub-license" and "per cent".
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Words that belong to a sentence or open a licence, and so end the name of a copyright holder.
HOLDER_STOP_WORDS = (
    "all any are be can cannot commercial distributed do everyone except for forbidden if is it "
    "may must no non noncommercial not only permission prohibited redistribution released shall "
    "spdx that this to under use used with without you"
).split()

# The patterns below are for text in lower case, and none of them depends on where lines break.
_SEPARATORS = r"[^\p{IsLD}\n]*+"
_COPYRIGHT_PREFIX = rf"copyright(?=[\s#*/;%:-]*+(?:\(c\)|[©\d<\[]))|©|\(c\)(?={_SEPARATORS}\n?{_SEPARATORS}\d{{4}})"
# A holder's name ends with its paragraph, with a sentence, or at a word that is no name.
_NOT_SENTENCE_END = r"(?!(?<=\p{L}{4})[.!](?:\s|\z))"
_HOLDER_STOP_PATTERN = (
    rf"(?:{'|'.join(HOLDER_STOP_WORDS)})\b|(?:\p{{IsLD}}++ )?licen[cs]"
)
_HOLDER_WORD = rf"{_NOT_SENTENCE_END}{_SEPARATORS}\n?{_SEPARATORS}(?!{_HOLDER_STOP_PATTERN})\p{{IsLD}}++"
_RIGHTS_RESERVED = r"(?:\P{IsLD}*+all\P{IsLD}++rights\P{IsLD}++reserved)?"
_COPYRIGHT_NOTICE = (
    rf"(?:{_COPYRIGHT_PREFIX})(?:{_HOLDER_WORD}){{0,32}}+{_RIGHTS_RESERVED}"
)
_LABEL = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?!\S)"
_LIST_LABEL = rf"(?={_LABEL})(?<![^\s#*/;%!<>])(?<!version[\s#*/;%-]{{1,16}}){_LABEL}"
_LEADING_COMMENT = (
    r"(?s)\A(?:#![^\n]*+)?+\s*+"
    r"(/\*.*?\*/|<!--.*?-->|(#|//|--|;|%)[^\n]*+(?:\n[ \t]*+\2[^\n]*+)*+)"
)


def canonicalise_lines(text: Column) -> Column:
    """The letters and digits of each line, in lower case.

    The labels of list items are left out, and copyright notices up to the end of the holder's name.
    """
    wording = F.replace(F.lower(text), F.lit("&"), F.lit(" and "))
    wording = F.regexp_replace(
        F.regexp_replace(wording, _COPYRIGHT_NOTICE, ""), _LIST_LABEL, ""
    )
    return F.regexp_replace(wording, r"[^\p{IsLD}\n]+", "")


def canonical_digest(lines: Column) -> Column:
    """The SHA-256 of canonical lines in one spelling, wherever they break."""
    canonical = F.replace(lines, F.lit("\n"), F.lit(""))
    for spelling, standard in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(spelling), F.lit(standard))
    return F.sha2(canonical, 256)


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    known = materialize(
        catalogue.select("licence", canonicalise_lines(F.col("text")).alias("lines"))
        .filter(F.col("licence").isNotNull() & F.col("lines").rlike("[^\n]"))
        .groupBy(canonical_digest(F.col("lines")).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    return F.broadcast(known) if known.count() <= MAX_BROADCAST_DIGESTS else known


def find_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join every text, by its canonical digest, to a catalogue (`licence`, `text`).

    The result has a row per document: `doc_id`; `canonical_sha256`; `licence`, if the entire text
    is a known one; and `licences`, sorted, which also holds those that an entire paragraph, line or
    leading comment states. Case, punctuation, wrapping, copyright notices and
    `EQUIVALENT_SPELLINGS` do not matter; any other change of wording does. Only digests are
    shuffled.

    A null text is empty, and a text without letters or digits matches nothing. Rows with equal id
    and text count once; null is an id like any other. Catalogue rows with a null are ignored, and
    of licences with the same wording the first name counts. Other columns are ignored, and an
    empty table gives an empty result.
    """
    lines = F.col("lines")
    paragraphs = F.filter(F.split(lines, "\n\n"), lambda part: part != lines)
    parts = F.array_remove(
        F.concat(paragraphs, F.split(lines, "\n"), F.array("comment")), ""
    )
    comment = canonicalise_lines(F.regexp_extract(lines, _LEADING_COMMENT, 1))
    digests = F.transform(F.concat(F.array(lines), parts), canonical_digest)
    units = (
        add_doc_key(docs)
        .select(*DOC_KEY, "row.doc_id", text_or_empty().alias("lines"))
        .transform(
            with_columns_once, {"lines": canonicalise_lines(lines), "comment": comment}
        )
        .select(*DOC_KEY, "doc_id", F.posexplode_outer(digests).alias("unit", "digest"))
    )
    is_entire = F.col("unit") == 0
    is_known = F.col("licence").isNotNull()
    return (
        lookup_join(units, _build_digest_lookup(catalogue), ["digest"], "left")
        .filter(is_entire | is_known)
        .groupBy(*DOC_KEY, "doc_id")
        .agg(
            F.max(F.when(is_entire, F.col("digest"))).alias("canonical_sha256"),
            F.max(F.when(is_entire, F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set("licence")).alias("licences"),
        )
        .drop(*DOC_KEY)
    )
