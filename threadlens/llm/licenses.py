"""Licence notices in whole texts, found by ordered signature rules.

A rule is a regular expression over normalised words, with a keyword that must occur
before the expression is tried, a priority and a confidence. Where detections overlap or
one lies inside another, the one of the better priority stays.
Everything runs as DataFrame functions on the row itself: no join, shuffle or Python.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose every place is reported, whatever other rules find there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
LICENSE = "licen[sc]e"

# Versioned licences: label, keyword, expression of the name, versions.
VERSIONED = (
    ("gpl", "general", f"(?:gnu )?general public {LICENSE}", "1.0 2.0 3.0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) general public {LICENSE}", "2.0 2.1 3.0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("agpl", "affero", f"(?:gnu )?affero general public {LICENSE}", "1.0 3.0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {LICENSE}", "1.1 1.2 1.3"),
    ("apache", "apache", f"apache(?: software)?(?: {LICENSE})?", "1.0 1.1 2.0"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}", "1.0 2.0"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}", "1.0 1.1"),
    ("cpl", "common", f"common public {LICENSE}", "1.0"),
    ("eupl", "union", f"european union public {LICENSE}", "1.0 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1.0 1.1 1.2"),
    ("afl", "academic", f"academic free {LICENSE}", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open", f"open software {LICENSE}", "1.0 1.1 2.0 2.1 3.0"),
    ("artistic", "artistic", f"artistic {LICENSE}", "1.0 2.0"),
    ("php", "php", f"php {LICENSE}", "3.0 3.01"),
    ("python", "python", f"python(?: software foundation)? {LICENSE}", "2.0"),
    ("zpl", "zope", f"zope public {LICENSE}", "1.1 2.0 2.1"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}", "1.0 1.1"),
    ("bsl", "boost", f"boost software {LICENSE}", "1.0"),
    ("busl", "business", f"business source {LICENSE}", "1.0 1.1"),
    ("lppl", "latex", f"latex project public {LICENSE}", "1.0 1.1 1.2 1.3"),
    ("odbl", "database", f"(?:odc )?open database {LICENSE}", "1.0"),
    ("ecl", "educational", f"educational community {LICENSE}", "1.0 2.0"),
    ("cc0", "cc0", "cc0", "1.0"),
)
CREATIVE_COMMONS = {
    "by": "attribution", "by sa": "attribution share ?alike", "by nc": "attribution non ?commercial",
    "by nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
# Licences and notices without versions: label, keyword, expression, confidence.
PLAIN = (
    ("mit", "mit", f"(?:the )?mit {LICENSE}", 0.9),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "isc", f"(?:the )?isc {LICENSE}", 0.9),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "bsd", f"bsd(?: style)? {LICENSE}", 0.8),
    ("bsd-2-clause", "bsd", f"(?:(?:2|two) clause|simplified|freebsd) bsd(?: {LICENSE})?", 0.9),
    ("bsd-3-clause", "bsd", f"(?:(?:3|three) clause|new|revised|modified) bsd(?: {LICENSE})?", 0.9),
    ("bsd-4-clause", "bsd", f"(?:(?:4|four) clause|original) bsd(?: {LICENSE})?", 0.9),
    *((f"bsd-{n}-clause", "bsd", f"bsd (?:{n}|{word}) clause(?: {LICENSE})?", 0.9)
      for n, word in ((2, "two"), (3, "three"), (4, "four"))),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("zlib", "zlib", f"zlib(?: libpng)? {LICENSE}", 0.9),
    ("unlicense", "unlicense", "(?:the )?unlicense", 0.8),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 1.0),
    ("wtfpl", "wtfpl", "wtfpl", 0.8),
    ("openssl", "openssl", f"openssl {LICENSE}", 0.9),
    ("postgresql", "postgresql", f"postgresql {LICENSE}", 0.9),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}", 0.9),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}", 0.9),
    ("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 0.7),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?", 0.6),
    ("no-warranty", "warranty", "(?:provided )?as is without warranty of any kind", 0.5),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)", 0.6),
    ("proprietary", "unauthorized", "unauthorized (?:copying|use|reproduction|distribution)[a-z ]{0,40} prohibited", 0.6),
    ("unnamed-license", "licensed", f"licensed under (?:the|an?) (?:[0-9a-z]+ ){{0,5}}?{LICENSE}", 0.3),
)


class Rule(NamedTuple):
    """``priority`` 1 is the best; ``expression`` sees words with one space between them."""

    label: str
    keyword: str
    expression: str
    priority: int
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules in order: versioned names and identifiers, names without version, notices."""
    rules = []
    between = "(?: or later)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?"
    names = [*VERSIONED, *(
        (f"cc-{short.replace(' ', '-')}", word, name, "1.0 2.0 2.5 3.0 4.0")
        for short, long in CREATIVE_COMMONS.items()
        for word, name in (("cc", f"cc {short}"), ("commons", f"creative commons {long}(?: {LICENSE})?")))]
    for label, keyword, name, versions in names:
        for version in versions.split():
            major, minor = version.split(".")
            number = f"{major} {minor}" if minor != "0" or label.startswith("cc-") else f"{major}(?: 0)?"
            rules.append(Rule(f"{label}-{version}", keyword, f"{name}{between}{number}", 1, 1.0))
            if keyword == label and name.endswith(label):
                # Short names also stand in one word with the version, as in GPLv3.
                rules += [Rule(f"{label}-{version}", f"{label}{v}{major}", f"{name}{v}{number}", 1, 1.0) for v in ("v", "")]
        rules.append(Rule(label, keyword, name, 2, 0.8))
    named = [label for label, _, _, sure in PLAIN if sure >= 0.8 and label != "bsd"]
    for label in dict.fromkeys([*(r.label for r in rules if r.priority == 1), *named]):
        spelled = re.sub("[-.]", " ", label)
        rules.append(Rule(label, "spdx", f"spdx {LICENSE} identifier {spelled}(?: only| or later)?", 1, 1.0))
    rules += [Rule(label, keyword, text, 3 if sure >= 0.8 else 4, sure) for label, keyword, text, sure in PLAIN]
    return sorted(rules, key=lambda r: r.priority)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, expression: Column) -> Column:
    """(start, end) word numbers of every match in words that stand between single spaces."""
    matches = F.regexp_extract_all(words, expression, F.lit(0))
    before = F.split(words, expression, -1)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + _spaces(pair["before"])
        last = first + _spaces(pair["match"])
        return F.struct(last.alias("at"), F.array_append(
            state["found"], F.struct(first.alias("start"), last.alias("end"))).alias("found"))

    pairs = F.zip_with(F.slice(before, 1, F.size(matches)), matches,
                       lambda b, m: F.struct(b.alias("before"), m.alias("match")))
    return F.aggregate(pairs, start, step, lambda s: s["found"])


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """(start, label) of every place of ``phrase``, overlapping ones included."""
    first, _, rest = phrase.partition(" ")
    # Only the first word is matched, so that the next place may begin inside the phrase.
    places = _places(words, F.lit(f"(?<= ){first}(?= {rest} )"))
    return F.transform(places, lambda x: F.struct(x["start"].alias("start"), F.lit(label).alias("label")))


def _resolve(found: Column) -> Column:
    """Detections left when of any two that overlap the one of the worse priority goes.

    Of equal priority, the earlier one stays, and the longer one if both start together,
    so a name inside a longer name is not reported.
    """
    kind = "struct<start:int,length:int,priority:int,label:string,confidence:double>"

    def step(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (new["start"] > last["start"] - last["length"])
        return (F.when(apart, F.array_append(kept, new)).when(new["priority"] >= last["priority"], kept)
                .otherwise(F.array_append(F.slice(kept, F.lit(1), F.size(kept) - 1), new)))

    # Lengths are negative, so that the longer of two with one start comes first.
    return F.aggregate(F.array_sort(found), F.array().cast(f"array<{kind}>"), step)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Words are runs of digits, ASCII letters (in lower case) and characters beyond ASCII.
    ``n_base`` counts all places of the phrases in ``PHRASES``; ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts, else null.
    ``labels`` adds what the signature rules find; ``score`` is the confidence of the
    surest detection, 0 without any. A null text counts as an empty one.
    """
    rules = signature_rules()
    anchors = sorted({r.keyword for r in rules} | {p.split()[0] for p in PHRASES})
    hint = f"(?i)(?<![0-9a-z])(?:{'|'.join(anchors)})(?![0-9a-z])"
    table = F.array(*[
        F.struct(F.lit(f" {r.keyword} ").alias("keyword"), F.lit(f"(?<= ){r.expression}(?= )").alias("expression"),
                 F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"), F.lit(r.confidence).alias("confidence"))
        for r in rules])
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), GAP, " ")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(hint), spaced).alias("words"))
    base = F.flatten(F.array(*[_phrase_places(F.col("words"), p, label) for p, label in PHRASES.items()]))
    detected = F.flatten(F.transform(
        F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"])),
        lambda r: F.transform(_places(F.col("words"), r["expression"]), lambda x: F.struct(
            x["start"].alias("start"), (x["start"] - x["end"]).alias("length"), r["priority"].alias("priority"),
            r["label"].alias("label"), r["confidence"].alias("confidence")))))
    some = F.col("words").isNotNull()
    found = rows.select(
        "doc_id", "n_words", F.when(some, base).alias("base"), F.when(some, _resolve(detected)).alias("rules"))
    labels = lambda column: F.coalesce(F.transform(column, lambda x: x["label"]), F.array().cast("array<string>"))
    join = lambda items: F.array_join(F.array_sort(F.array_distinct(items)), ",")
    starts = F.transform("base", lambda x: x["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        join(labels("base")).alias("base_labels"), join(F.concat(labels("base"), labels("rules"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("rules", lambda x: x["confidence"])), F.lit(0.0)).alias("score"))
