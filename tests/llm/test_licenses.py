"""Licence statements and counted phrases, against a plain word-by-word search."""

import re

from cinelake.llm.licenses import signature_rules, with_licenses

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def scan(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, low_text string")
    return [r["licenses"] for r in with_licenses(docs).orderBy("id").collect()]


def test_counted_phrases_match_a_plain_search(spark):
    texts = ["CC BY, cc-by; (CC)by", "GNU General Public License. ALL rights reserved!", "all right reserved cc",
             "cc bye all  rights\nreserved", None, "", "cc é by ccby cc", "Í cc by", "x " * 3000 + "cc by " * 40, "cc by cc cc by"]
    for text, got in zip(texts, scan(spark, texts)):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        want = sorted((i, i + len(p), label) for p, label in PHRASES.items() for i in range(len(words))
                      if tuple(words[i:i + len(p)]) == p)
        assert got["n_words"] == len(words)
        assert [tuple(x) for x in got["phrases"]] == want, text


def test_a_notice_hides_what_lies_in_it(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.",
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "plain words about a mitten",
             "Licensed under the Apache License, Version 2.0. See the BSD license."]
    found = [[(x["start"], x["upto"], x["label"]) for x in r["detections"]] for r in scan(spark, texts)]
    assert found[0] == [(3, 12, "gpl")]
    assert found[1] == [(0, 5, "mit")]
    assert found[2] == [(0, 7, "cc-by-nc")]
    assert found[3] == []
    assert [x[2] for x in found[4]] == ["apache", "bsd"]


def test_rules_are_ordered_and_valid():
    rules = signature_rules()
    assert len(rules) > 200 and [r.priority for r in rules] == sorted(r.priority for r in rules)
    assert all(re.compile(r.pattern) for r in rules)


def test_scores_and_empty_table(spark):
    notice, phrase, none = scan(spark, ["Released under the MIT License.", "all rights reserved", "nothing here"])
    assert notice["score"] == 1.0 and 0 < phrase["score"] < 1 and none["score"] == 0
    assert scan(spark, []) == []


def test_short_notices_and_names_that_stand_alone(spark):
    cases = {"It may not be copied.": ["restricted"], "This text may  not be\nredistributed": ["restricted"],
             "Copyright © 2020 Name": ["copyright"], "© 2019–2021 Name": ["copyright"], "Copyright (c) 2020 Name": ["copyright"],
             "Licensed under the MPL 2.0": ["mpl"], "CC BY-SA 4.0": ["cc-by-sa"], "Photo: CC BY-NC 4.0": ["cc-by-nc"],
             "CC BY-NC-SA 4.0": ["cc-by-nc-sa"], "GPLv3": ["gpl"], "BSD-3-Clause": ["bsd-3-clause"],
             "a simple example": [], "Apache 1 and the river": []}
    found = [[x["label"] for x in r["detections"]] for r in scan(spark, list(cases))]
    assert dict(zip(cases, found)) == cases


def test_names_with_other_meanings_and_whole_licence_texts(spark):
    cases = {
        "It is subject to artistic interpretation.": "",
        "Published under the MIT Press imprint.": "",
        "Published under the MIT License.": "mit",
        "Licensed under MIT.": "mit",
        "Distributed under the BSD 3.": "bsd",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    }
    found = [",".join(sorted({x["label"] for x in r["detections"]})) for r in scan(spark, list(cases))]
    assert dict(zip(cases, found)) == cases
