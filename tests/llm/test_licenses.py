"""License phrases and notices against a plain-Python version."""

from __future__ import annotations

import math
import random
import re

from crmlake.llm.licenses import NOTICES, PHRASES, scan_licenses


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text):
    words = split(text)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        hits = [k for k in range(len(words)) if words[k : k + len(own)] == own]
        places += hits
        labels |= {label} if hits else set()
    more, best = set(labels), 0.0
    for sentence in re.split(r"\n[ \t\n\x0b\f\r]*\n|(?<=[.!?;])[ \t\n\x0b\f\r]+", text or ""):
        found = split(sentence)
        for notice, label, telling in NOTICES:
            own, reach = set(notice.split()), 2 * len(notice.split())
            for k in range(len(found)):
                near = own & set(found[k : k + reach])
                if len(near) >= math.ceil(0.8 * len(own) - 1e-9) and near >= set(telling.split()):
                    more.add(label)
                    best = max(best, len(near) / len(own))
    return len(words), sorted(places), sorted(labels), sorted(more), 1.0 if labels else best


def test_documents_are_scanned_as_by_comparing_all(spark):
    draw = random.Random(2)
    words = sorted({w for notice, *_ in NOTICES for w in notice.split()}) + ["other", "Words.", "é", "漢字", "2.0", "\n"]
    texts = [None, "", "...", "MIT License", "mit\nlicense mit-license", "CC BY-NC 4.0", "Licensed under the Apache License, Version 2.0.", "éMIT License", "All rights, all of them, reserved.", "x " * 4_000 + "apache license", "y " * 61 + "released under the mit license " + "y " * 90 + "all rights reserved"]
    texts += [notice.upper() + "." for notice, *_ in NOTICES]
    for notice, *_ in NOTICES * 6:
        own = notice.split()
        for _ in range(draw.randrange(4)):
            own[draw.randrange(len(own))] = draw.choice(words)
        draw.shuffle(own) if draw.random() < 0.3 else None
        texts.append(" ".join([draw.choice(words) for _ in range(draw.randrange(20))] + own))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, id int")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for k, text in enumerate(texts):
        r = found[k]
        got = (r.n_words, r.places, r.base_labels, r.labels, round(r.score, 9))
        assert got == (*(x := plain(text))[:4], round(x[4], 9)), repr(text)[:200]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_notices_wrapped_over_lines_are_found(spark):
    header = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    texts = [header, header.replace(" ", "\n"), header.replace("\n", "\r\n * "), "Redistribution and use in source and binary\n \nforms, with or without modification, are permitted"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {0: ["bsd"], 1: ["bsd"], 2: ["bsd"], 3: []}


def test_each_notice_has_its_own_label_only(spark):
    told = {
        "Released under the MIT License.": "mit",
        "Released under the Apache License.": "apache",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "This work is licensed under the GNU General Public License version 2.": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "all the rights were on the left side of the hall and the seats were reserved": "",
        "All rights reserved": "all-rights-reserved",
        "This software is free to any person with permission to copy": "",
    }
    docs = spark.createDataFrame(list(enumerate(told)), "doc_id long, text string")
    found = {r.doc_id: ",".join(r.labels) for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(told.values()))
