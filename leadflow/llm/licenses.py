"""License notices in texts, found by ordered signature rules.

A text is read as its words, A-Z as a-z, with single spaces between them.  Only texts
with the keyword of a rule are examined further.

A rule (``license_rules``) has a label, a pattern and a strength; its keyword, which every
match has, is taken from the pattern.  Rules apply from the most specific to the most
general, and the words that a rule matches are taken out of the text before the next one
applies.  So a detection inside a stronger one is suppressed: "lesser general public
license" is never also a notice of the general public license.

Some plain phrases (``PHRASES``) are counted besides, wherever their words stand one after
another; their labels always stay.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.license_rules import CLAIMS, LINKS, NAMES, SENTENCES

# Characters that are not part of a word: all of ASCII but letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# What can stand before a licence's name, and the strength of the evidence then.
_TAGGED = " spdx license identifier"
_GRANTED = " (?:licensed|released|distributed|available|published) under"


def rules() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and strength of every rule, in the order in which they apply."""
    parts = [(SENTENCES, 1.0), (LINKS, 0.8), (NAMES, 0.6), (CLAIMS, 0.3)]
    return [(label, keyword(pattern), pattern, strength) for part, strength in parts for label, pattern in part]


def keyword(pattern: str) -> str:
    """The longest beginning of a word that every match of ``pattern`` has."""
    plain, before = re.sub(r"\\d|\.\{.*?\}|[a-z ]\?", "#", pattern.replace("(?:", "(")), None
    while plain != before:
        plain, before = re.sub(r"\([^()]*\)[?*]?", "#", plain), plain
    return max(re.findall(r"(?:^| )([0-9a-z©]+)", plain), key=len)


def _beginnings() -> list[str]:
    """The keywords of all rules and phrases, sorted, without those that begin with another."""
    words = {rule[1] for rule in rules()} | {keyword(phrase) for phrase in PHRASES.values()}
    return sorted(word for word in words if not any(word != other and word.startswith(other) for other in words))


def _any_of(words: list[str]) -> str:
    """A pattern for any of some sorted words, with a branch for each first letter."""
    return "|".join(first + "(?:" + "|".join(word[1:] for word in group) + ")" for first, group in groupby(words, key=lambda word: word[0]))


def _applied(text: Column) -> Column:
    """Labels and the largest strength of the rules that match, each on what earlier ones have left of the text."""
    beginnings = _beginnings()
    table = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(next(filter(word.startswith, beginnings))).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(strength).alias("strength"))
        for label, word, pattern, strength in rules()
    ])
    # One pass over the text tells which rules can match at all.
    present = F.array_distinct(F.regexp_extract_all(text, F.lit(f" ({_any_of(beginnings)})"), F.lit(1)))

    def apply(state: Column, rule: Column) -> Column:
        pattern = F.concat(F.lit(" (?:"), rule.pattern, F.lit(")(?= )"))
        matches = F.regexp_like(state.text, pattern)
        # The pattern itself may begin with the words before the name.
        tagged = F.regexp_like(state.text, F.concat(F.lit(f"(?={_TAGGED} )(?:{_TAGGED})?"), pattern))
        granted = F.regexp_like(state.text, F.concat(F.lit(f"(?={_GRANTED} )(?:{_GRANTED}(?: the| terms| of| gnu| an?){{0,4}})?"), pattern))
        after = F.struct(
            F.regexp_replace(state.text, pattern, F.lit(" /")).alias("text"),
            F.concat(state.labels, F.array(rule.label)).alias("labels"),
            F.greatest(state.score, rule.strength, F.when(tagged, 1.0).when(granted, 0.9)).alias("score"),
        )
        return F.when(matches, after).otherwise(state)

    start = F.struct(text.alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    tried = F.flatten(F.transform(F.array(present), lambda words: F.filter(table, lambda rule: F.array_contains(words, rule.keyword))))
    return F.aggregate(tried, start, apply)


def _places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another, counted in words from 0."""
    parts = phrase.split()
    return F.filter(
        F.transform(words, lambda word, i: F.when(word == parts[0], i)),
        lambda i: i.isNotNull() & F.forall(F.array(*[F.struct(F.lit(j).alias("at"), F.lit(part).alias("word")) for j, part in enumerate(parts)]),
                                           lambda part: F.coalesce(F.get(words, i + part.at) == part.word, F.lit(False))),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The notices of each document.

    ``n_words``: words of the text.  ``n_base``: places of all ``PHRASES``; ``first_word`` and
    ``last_word``: the smallest and largest of them.  ``base_labels`` and ``labels``: sorted and
    joined by commas, of the phrases alone and of the rules too.  ``score``: strength of the best
    evidence, 0 without any.  A null text counts as empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # In any case and spelling, a text without any of the keywords has no notice.
    spotted = F.regexp_like("text", F.lit(f"(?i)(?:^|{_GAP})(?:{_any_of(_beginnings())})".replace("icens", "icen[cs]")))
    plain = F.regexp_replace(F.translate("text", _UPPER, _LOWER), _GAP + "+", " ")
    rows = rows.select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), F.when(spotted, F.trim(plain)).alias("plain"))
    rows = rows.withColumns({"words": F.split("plain", " "), "found": F.when(F.col("plain").isNotNull(), _applied(F.regexp_replace(F.concat(F.lit(" "), "plain", F.lit(" ")), " licence", " license")))})
    rows = rows.withColumns({label: _places(F.col("words"), phrase) for label, phrase in PHRASES.items()})
    rows = rows.withColumns({
        "places": F.concat(*PHRASES),
        "base": F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES])),
    })
    none = F.array().cast("array<string>")
    return rows.select(
        "doc_id",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found.labels", none))), ",").alias("labels"),
        F.coalesce(F.when(F.size("base") > 0, F.greatest("found.score", F.lit(0.6))).otherwise(F.col("found.score")), F.lit(0.0)).alias("score"),
    )
