"""Neutral identity terms and counterfactual sentence pairs generated by swapping them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms in the same tuple are interchangeable in a sentence. Each is a single lowercase word.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)


def generate_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return (`text`, `swapped`) for each sentence, identity term in it and alternative term."""
    replacements = {
        term: sorted({*terms} - {term}) for terms in identity_terms for term in terms
    }
    replacement_map = F.map_from_arrays(
        F.lit(list(replacements)), F.array(*map(F.lit, replacements.values()))
    )
    sentences = F.split(F.lower("text"), r"[.!?\n]+")
    matched_terms = F.array_intersect(
        F.split("text", r"[^\p{L}\p{N}]+"), F.lit(list(replacements))
    )
    term_pattern = F.format_string(r"(?<![\p{L}\p{N}])%s(?![\p{L}\p{N}])", "term")
    return (
        docs.select(F.explode(sentences).alias("text"))
        .select("text", F.explode(matched_terms).alias("term"))
        .select(
            "text", "term", F.explode(replacement_map[F.col("term")]).alias("other")
        )
        .select(
            "text",
            F.regexp_replace("text", term_pattern, F.col("other")).alias("swapped"),
        )
    )
