"""Recognising licences sentence by sentence (German, Manabe and Inoue, 2010), in SQL functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.llm.corpus import documents
from tundish.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A single line break ends no sentence, because notices are wrapped; nor does the stop in "v. 2".
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s|\n[^\n\p{L}\p{N}]*\n"

_NORMALISATION_RULES = (
    ("licence", "license"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(\b|(?<=pl))v(er|ersion)?\W*(?=\d)", " "),
    (r"(?<=\d)\.0\b|(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: str = LEGAL_KEYWORDS_PATTERN,
) -> DataFrame:
    """The licences that each document states anywhere in its text. No text is shuffled.

    Per document: the sorted ``licenses``, the most restrictive ``category`` among them, the
    ``sentence_ids`` in the order of the text, and ``n_unknown``, the legal sentences that are not
    known and may need a reader. Without a licence, as for a null or empty text, the lists are empty
    and the category is ``none``. The package's other rules for odd rows apply too.
    """
    legal = F.filter(
        F.split("text", _SENTENCE_END_PATTERN),
        lambda one: one.rlike(f"(?i){legal_words}"),
    )
    known = F.transform(
        F.transform(legal, _normalise_sentence),
        lambda one: _match_sentence_ids(one, sentences),
    )
    scanned = documents(docs).select("doc_id", known.alias("known"))
    matched = scanned.select(
        "doc_id",
        _match_rules(F.flatten("known"), rules).alias("rules"),
        F.flatten("known").alias("sentence_ids"),
        F.size(F.filter("known", lambda ids: F.size(ids) == 0)).alias("n_unknown"),
    )
    strictest = F.get(F.lit(list(CATEGORIES)), F.array_max("rules.strictness"))
    return matched.select(
        "doc_id",
        F.sort_array(F.array_distinct("rules.license")).alias("licenses"),
        F.coalesce(strictest, F.lit("none")).alias("category"),
        "sentence_ids",
        "n_unknown",
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """What a sentence is known as; several ids, in order, if notices run on without a stop."""
    tried = [
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
            F.lit(name).alias("id"),
        )
        for name, pattern in sentences.items()
    ]
    return F.sort_array(F.filter(F.array(*tried), lambda one: one["at"] > 0))["id"]


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Try the rules in order on a sequence of ids, striking out the sentences of each match."""
    table = F.arrays_zip(
        F.lit([rule.license for rule in rules]).alias("license"),
        F.lit([CATEGORIES.index(rule.category) for rule in rules]).alias("strictness"),
        F.lit([f"<{'><'.join(rule.sentences)}>" for rule in rules]).alias("sequence"),
    )

    def state(rest: Column, found: Column) -> Column:
        return F.struct(rest.alias("rest"), found.alias("found"))

    def try_rule(so_far: Column, rule: Column) -> Column:
        rest, sequence = so_far["rest"], rule["sequence"]
        after = state(
            F.replace(rest, sequence, F.lit("<>")),
            F.array_append(so_far["found"], rule),
        )
        return F.when(rest.contains(sequence), after).otherwise(so_far)

    nothing = F.array().cast(
        "array<struct<license: string, strictness: int, sequence: string>>"
    )
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    found = F.aggregate(table, state(sequence, nothing), try_rule)["found"]
    return F.when(F.size(identifiers) > 0, found).otherwise(nothing)
