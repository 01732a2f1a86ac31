"""Keyword search over claim descriptions.

Descriptions are indexed as unstemmed tokens. Inflection is handled by query expansion: each query
term is expanded to all of its regular forms, so no stemmer has to run over the table.
"""

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import all_of

# Irregular plurals of nouns found in claim descriptions.
IRREGULAR_PLURALS = {
    "analysis": "analyses",
    "calorie": "calories",
    "calf": "calves",
    "child": "children",
    "diagnosis": "diagnoses",
    "foot": "feet",
    "man": "men",
    "prosthesis": "prostheses",
    "tooth": "teeth",
    "vertebra": "vertebrae",
    "woman": "women",
}
_ES_PLURAL_ENDINGS = ("s", "x", "z", "ch", "sh", "o")
# Nouns that look plural but do not inflect.
_INVARIANT_NOUNS = {
    "diabetes",
    "herpes",
    "means",
    "measles",
    "mumps",
    "news",
    "series",
    "species",
}
# Suffixes of nouns that are never verbs.
_NOUN_ONLY_PATTERN = r".{3,}(?<!s)ist|.+(ism|ness|ician|logy|therapy|scopy|graphy|tomy|itis|osis)|.{3,}ity"
# Stressed final syllables of longer verbs that double their last consonant, as in "admitted".
_STRESSED_ENDING_PATTERN = (
    r"(?<!li)(?<!vo)mit|(?<!f)fer|cur|pel|trol|gret|gin|forget|quip|gram"
)


def with_search_terms(claims: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct lowercase alphanumeric tokens in the description."""
    # Lowercasing a dotted capital I yields "i" plus a combining mark, which would split the token.
    text = F.lower(F.replace("description", F.lit("İ"), F.lit("I")))
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    return claims.withColumn("terms", F.array_distinct(tokens))


def search(indexed_claims: DataFrame, query: str) -> DataFrame:
    """Return claims matching every ``query`` term in any form, ignoring English stop words."""
    stop_words = _tokenize(" ".join(StopWordsRemover.loadDefaultStopWords("english")))
    query_terms = sorted(_tokenize(query) - stop_words)
    predicates = [
        F.arrays_overlap("terms", F.lit(sorted(expand_word_forms(term))))
        for term in query_terms
    ]
    return indexed_claims.where(
        all_of(predicates) if predicates else F.lit(False)
    ).drop("terms")


def expand_word_forms(word: str) -> set[str]:
    """Return the forms that share a base with ``word``. Some are non-words that match nothing."""
    nouns = _get_singular_forms(word)
    bases = nouns | {verb for noun in nouns for verb in _get_verb_bases(noun)}
    return {word} | {form for base in bases for form in _generate_inflections(base)}


def _tokenize(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.replace("İ", "I").lower()))


def _get_singular_forms(word: str) -> set[str]:
    if irregular := {
        singular
        for singular, plural in IRREGULAR_PLURALS.items()
        if word in (singular, plural)
    }:
        return irregular
    if word in _INVARIANT_NOUNS:
        return {word}
    if re.fullmatch(r"..+ies", word):
        return {word[:-3] + "y"}
    if word.endswith("es") and word[:-2].endswith(_ES_PLURAL_ENDINGS) and len(word) > 4:
        return {word[:-2], word[:-1]}
    if re.fullmatch(r"..+[^siu]s", word):
        return {word, word[:-1]}
    return {word}


def _get_verb_bases(word: str) -> set[str]:
    if re.fullmatch(r"..+ied", word):
        return {word[:-3] + "y"}
    match = re.fullmatch(r"(.*[aeiouy].*[^e])(?:ed|ing)", word)
    if not match:
        return set()
    stem = match[1]
    if re.search(r"([^aeioulsz])\1$|[aeiou].*[^aeiou][eo]ll$", stem):
        return {stem, stem[:-1]}
    # A short stem would have doubled its final consonant: "caring" comes from "care", not "car".
    return {stem + "e"} if _doubles_final_consonant(stem) else {stem, stem + "e"}


def _doubles_final_consonant(base: str) -> bool:
    return bool(
        re.fullmatch(
            rf"[^aeiou]*[aeiou][^aeiouwxy]|.*({_STRESSED_ENDING_PATTERN})", base
        )
    )


def _generate_inflections(base: str) -> set[str]:
    if base in _INVARIANT_NOUNS:
        return {base}
    if re.search(r"[^aeiou]y$", base):
        plurals = {base[:-1] + "ies"}
        verb_forms = {base[:-1] + "ied", base + "ing", base + "ings"}
    else:
        plurals = (
            {base + "s", base + "es"}
            if base.endswith(_ES_PLURAL_ENDINGS)
            else {base + "s"}
        )
        stems = {
            (
                base + base[-1]
                if _doubles_final_consonant(base)
                else base.removesuffix("e")
            )
        }
        if re.search(r"[aeiou].*[^aeiou]el$", base):
            # British spelling, as in "cancelled".
            stems.add(base + "l")
        verb_forms = {
            stem + suffix for stem in stems for suffix in ("ed", "ing", "ings")
        }
    nouns = {base, IRREGULAR_PLURALS.get(base, base), *plurals} - _INVARIANT_NOUNS
    return nouns if re.fullmatch(_NOUN_ONLY_PATTERN, base) else nouns | verb_forms
