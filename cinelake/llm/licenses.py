"""Licence statements in documents, by ordered signature rules.

A rule is a pattern over a text's words with a label, a keyword and a priority.
A pattern is tried only on texts that hold its keyword. Where a detection lies
within another one of the same or a higher priority, it is dropped, so that "GPL"
inside "licensed under the GPL version 3" is not reported besides. Everything is
a column expression: the text is never shuffled and never leaves the JVM.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table
from .common import free_name

#: What separates words in a text; in words, A-Z are lower-cased and other letters left as they are.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases of which every place is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword and name of each licence, as a pattern over lower-case words.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("apache", "apache", r"apache(?: software)?"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("boost", "boost", r"boost software"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("cc-by", "attribution", r"creative commons attribution(?: international)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-nd", "noncommercial", r"(?:creative commons )?attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution noncommercial sharealike"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-nd", "noderivatives", r"(?:creative commons )?attribution noderivatives"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution sharealike"),
    ("cc0", "cc0", r"(?:creative commons )?cc0"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "common development", r"common development and distribution"),
    ("cecill", "cecill", r"cecill"),
    ("epl", "eclipse", r"eclipse public"),
    ("epl", " epl", r"epl"),
    ("eupl", "european union", r"european union public"),
    ("eupl", " eupl", r"eupl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation"),
    ("gfdl", " gfdl", r"gfdl"),
    ("gfdl", "gnu fdl", r"gnu fdl"),
    ("gpl", "general public", r"(?:gnu )?general public"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("mit", "mit", r"mit"),
    ("mpl", "mozilla", r"mozilla public"),
    ("mpl", " mpl", r"mpl"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-pl", " ms pl", r"ms pl"),
    ("odbl", " odbl", r"odbl"),
    ("odbl", "open database", r"open(?: data commons)? open database|open database"),
    ("ofl", "open font", r"(?:sil )?open font"),
    ("ofl", " ofl", r"ofl"),
    ("ofl", "sil ofl", r"sil ofl"),
    ("openssl", "openssl", r"openssl"),
    ("php", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python software", r"python software foundation"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("zpl", "zope", r"zope public"),
]

#: Names that mean other things too, unless the word licence or a version follows or the text says "licensed".
AMBIGUOUS = frozenset(("apache", "artistic", "boost", "bsd", "isc", "mit", "openssl", "php", "postgresql", "psf", "x11", "zlib"))

_VERSION = r"(?: (?:international|unported))?(?: (?:version|v))?(?: v?\d+){0,2}(?: or (?:any )?later)?"
_LICENCE = r"(?: (?:public )?licen[cs]e)?"
_SURE = r"(?: (?:public |style )?licen[cs]es?| (?:version |v ?)?\d)"

#: How texts refer to a licence by its name, with the priority of each way (0 is the highest).
STATEMENTS = [
    (0, r"licen[cs]ed (?:[^ ]+ ){0,3}?"
        r"under (?:the |a |an )?(?:terms (?:and conditions )?of (?:the )?)?(?:gnu )?NAME" + _LICENCE + _VERSION),
    (0, r"(?:released|distributed|published|available|provided|shared|offered|redistribute|modify) (?:[^ ]+ ){0,3}?"
        r"under (?:the |a |an )?(?:terms (?:and conditions )?of (?:the )?)?(?:gnu )?NAMESURE" + _VERSION),
    (0, r"(?:subject to|governed by|covered by|accept|agree to) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
        r"NAMESURE" + _VERSION),
    (0, r"spdx licen[cs]e identifier NAME" + _VERSION),
    (1, r"(?:see|read|copy of) (?:the )?NAME licen[cs]e" + _VERSION),
    (1, r"NAME (?:public )?licen[cs]ed?" + _VERSION),
]

#: Sentences by which a licence's own text is known: label, keyword and pattern, of the highest priority.
TEXTS = [
    ("apache", "apache license", r"apache license version 2 0 january 2004"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,12}?may be used to endorse or promote products"),
    ("cc0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("isc", "with or without fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose "
                                   r"with or without fee is hereby granted"),
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
]

#: Names that mean a licence wherever they stand: label, keyword and pattern, of the lowest priority.
ALONE = [(label, keyword, name + _VERSION) for label, keyword, name in [
    ("agpl", " agpl", r"agpl(?:v\d)?"),
    ("apache", " apache", r"apache (?:version |v)?2(?: 0)?"),
    ("bsd-2-clause", "2 clause", r"(?:bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "3 clause", r"(?:bsd 3 clause|3 clause bsd)"),
    ("cc-by-nc", " cc by nc", r"cc by nc"),
    ("cc-by-nc-nd", " cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", " cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", " cc by nd", r"cc by nd"),
    ("cc-by-sa", " cc by sa", r"cc by sa"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial"),
    ("cc-by-nc-nd", "noncommercial", r"creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution noncommercial sharealike"),
    ("cc-by-nd", "noderivatives", r"creative commons attribution noderivatives"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike"),
    ("cc0", " cc0", r"cc0"),
    ("cddl", " cddl", r"cddl"),
    ("cecill", " cecill", r"cecill"),
    ("epl", " epl ", r"epl (?:v ?)?[12] 0"),
    ("eupl", " eupl", r"eupl"),
    ("gfdl", " gfdl", r"gfdl"),
    ("gpl", " gpl", r"gpl(?:v\d)?"),
    ("lgpl", " lgpl", r"lgpl(?:v\d)?"),
    ("mpl", " mpl ", r"mpl (?:v ?)?[12] [01]"),
    ("odbl", " odbl", r"odbl"),
    ("unlicense", " unlicense", r"unlicense"),
    ("wtfpl", " wtfpl", r"wtfpl"),
]]

_YEARS = r"(?:\d{4}(?:–\d{4})? )"

#: Statements that name no licence: label, keyword and pattern, all of the lowest priority.
GENERAL = [
    ("copyright", "copyright", r"copyright (?:(?:c |© ?)" + _YEARS + r"*|" + _YEARS + r"+)(?:by )?[^ ]+"),
    ("copyright", " ©", r"© ?" + _YEARS + r"+(?:by )?[^ ]+"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("no-warranty", "warranty", r"without (?:any )?warranty(?: of any kind)?"),
    ("no-warranty", "as is", r"provided (?:by [^ ]+ [^ ]+ )?as is"),
    ("permission", "permission", r"permission is hereby granted(?: free of charge)?"),
    ("permission", "redistribution", r"redistribution and use in source and binary forms"),
    ("restricted", "permission", r"without (?:the )?(?:prior )?(?:written )?permission"),
    ("restricted", "commercial use", r"(?:not for|no) commercial use"),
    ("restricted", "may not be", r"may not be (?:reproduced|copied|redistributed)"),
    ("unnamed", "under", r"licen[cs]ed under"),
]

#: A text without any of these has no detection.
GATES = ("licen", "copyright", "reserved", "cc", "public", "warranty", "permission", "redistribut",
         "provided", "commercial", "may not be", "©", "subject", "governed", "covered", "accept", "agree", " under ",
         *dict.fromkeys(keyword for _, keyword, _ in (*ALONE, *TEXTS)))

WEIGHTS = {0: 1.0, 1: 0.75, 2: 0.4}
PHRASE_WEIGHT = 0.5


class Rule(NamedTuple):
    priority: int
    number: int
    label: str
    keyword: str
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules, best first."""
    named = [(p, label, keyword, way.replace("SURE", _SURE if label in AMBIGUOUS else _LICENCE).replace("NAME", f"(?:{name})"))
             for p, way in STATEMENTS for label, keyword, name in FAMILIES]
    found = sorted([(0, *t) for t in TEXTS] + named + [(2, *g) for g in (*ALONE, *GENERAL)], key=lambda r: r[0])
    return [Rule(p, n, label, keyword, f" ({pattern})(?= )") for n, (p, label, keyword, pattern) in enumerate(found)]


def _count(text: Column, of: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(of), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """``(start, upto)``: the words that each match of a pattern covers, counted from 0.

    Matches are marked with two characters that no word holds, and the text is cut there.
    """
    cut = F.split(F.regexp_replace(words, pattern, F.lit(" \x01$1\x02")), "\x01")
    pieces = F.transform(cut, lambda x: F.struct(
        _count(x, " ").alias("all"),
        F.when(F.contains(x, F.lit("\x02")), _count(F.substring_index(x, "\x02", 1), " ") + 1).alias("own")))
    none = F.array().cast("array<struct<start:int,upto:int>>")
    return F.aggregate(pieces, F.struct(F.lit(-1).alias("at"), none.alias("found")), lambda acc, x: F.struct(
        (acc["at"] + x["all"]).alias("at"),
        F.when(x["own"].isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(
            F.struct(acc["at"].alias("start"), (acc["at"] + x["own"]).alias("upto"))))).alias("found")))["found"]


def _unsuppressed(hits: Column) -> Column:
    """Hits that lie in no other of the same or a higher priority, in the order of the text.

    Sorted by start, longest first, a hit is covered if one before it with such a
    priority ends no earlier; the furthest end of each priority is enough to tell.
    """
    levels = range(3)
    kept = "array<struct<start:int,to:int,priority:int,number:int,upto:int,label:string>>"
    return F.aggregate(F.array_sort(hits), F.struct(
        *(F.lit(-1).alias(f"end{k}") for k in levels), F.array().cast(kept).alias("kept")),
        lambda acc, x: F.struct(
            *(F.when(x["priority"] == k, F.greatest(acc[f"end{k}"], x["upto"])).otherwise(acc[f"end{k}"])
              .alias(f"end{k}") for k in levels),
            F.when(F.greatest(*(F.when(x["priority"] >= k, acc[f"end{k}"]).otherwise(-1) for k in levels))
                   >= x["upto"], acc["kept"]).otherwise(F.concat(acc["kept"], F.array(x))).alias("kept")))["kept"]


def with_licenses(docs: DataFrame, text: str = "text", out: str = "licenses",
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` and a struct ``out``, a row for every row.

    ``n_words``; ``phrases``, an array of ``(start, upto, label)`` with every place of
    the counted phrases; ``detections``, an array of ``(start, upto, label, priority)``;
    and ``score``, the strength of the best of either, from 0 (none) to 1. Places are
    numbers of words from 0, ``upto`` not included. A null text has no words.
    """
    phrases = PHRASES if phrases is None else phrases
    low, spaced, words, hits, base = (free_name(docs, n) for n in (
        "low_text", "spaced_text", "word_text", "rule_hits", "phrase_hits"))
    gates = [*GATES, *(p.split()[0] for p in phrases)]
    # One space before, between and after the words.
    padded = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), SEPARATORS, " ")
    lowered = docs.withColumn(spaced, padded).withColumn(low, F.lower(spaced))
    any_gate = F.lit(False)
    for gate in dict.fromkeys(gates):
        any_gate = any_gate | F.contains(F.col(low), F.lit(gate))
    plain = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    gated = lowered.withColumn(words, F.when(any_gate, plain)).drop(low)

    rules = F.from_json(F.lit(json.dumps([r._asdict() for r in signature_rules()])),
                        "array<struct<priority:int,number:int,label:string,keyword:string,pattern:string>>")
    tried = F.filter(rules, lambda r: F.contains(F.col(words), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(_places(F.col(words), r["pattern"]), lambda x: F.struct(
        x["start"].alias("start"), (-x["upto"]).alias("to"), r["priority"].alias("priority"),
        r["number"].alias("number"), x["upto"].alias("upto"), r["label"].alias("label")))))

    def every_place(phrase: str, label: str) -> Column:
        return F.transform(_places(F.col(words), F.lit(f" ({phrase})(?= )")), lambda x: F.struct(
            x["start"].alias("start"), x["upto"].alias("upto"), F.lit(label).alias("label")))

    counted = F.array_sort(F.concat(*(every_place(*p) for p in phrases.items())))
    scanned = gated.withColumns({hits: F.when(F.col(words).isNotNull(), _unsuppressed(found)),
                                 base: F.when(F.col(words).isNotNull(), counted)})
    detections = F.coalesce(F.transform(hits, lambda x: F.struct(
        x["start"].alias("start"), x["upto"].alias("upto"), x["label"].alias("label"), x["priority"].alias("priority"))),
        F.array().cast("array<struct<start:int,upto:int,label:string,priority:int>>"))
    places = F.coalesce(F.col(base), F.array().cast("array<struct<start:int,upto:int,label:string>>"))
    best = F.array_min(F.transform(detections, lambda x: x["priority"]))
    weight = F.greatest(F.lit(0.0), F.when(F.size(places) > 0, PHRASE_WEIGHT),
                        *(F.when(best == p, w) for p, w in WEIGHTS.items()))
    return scanned.withColumn(out, F.struct(
        (_count(F.col(spaced), " ") - 1).alias("n_words"), places.alias("phrases"),
        detections.alias("detections"), weight.alias("score"))).drop(spaced, words, hits, base)


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document and where its counted phrases stand."""
    x = F.col("licenses")
    places = x["phrases"]["start"]
    own, all_labels = x["phrases"]["label"], F.concat(x["phrases"]["label"], x["detections"]["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return with_licenses(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", x["n_words"].cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(own).alias("base_labels"), joined(all_labels).alias("labels"), x["score"].alias("score"))
