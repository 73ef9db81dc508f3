"""Finds known licences, as full texts or one-line statements, by joining digests of canonical words."""

import hashlib
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm.texts import struct_of

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version."""

# (licence, may the work be used commercially, may it be relicensed, texts that state it).
# Texts are written as they usually appear; canonical_words makes their variants equal.
KNOWN = [
    ("MIT", True, True, [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        """MIT License

Copyright (c) <year> <holder>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""]),
    ("ISC", True, True, [
        "Licensed under the ISC License.",
        """ISC License

Copyright (c) <year> <holder>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""]),
    ("Apache-2.0", True, True, [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License").',
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""]),
    ("BSD-2-Clause", True, True, ["Licensed under the BSD 2-Clause License."]),
    ("BSD-3-Clause", True, True, ["Licensed under the BSD 3-Clause License."]),
    ("MPL-1.1", True, False, ["Licensed under the Mozilla Public License, version 1.1."]),
    ("MPL-2.0", True, False, [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("Artistic-1.0", True, False, ["Licensed under the Artistic License."]),
    ("GPL-1.0", True, False, ["Licensed under the GNU General Public License, version 1."]),
    ("GPL-2.0", True, False, [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL v2.",
        GNU_NOTICE.format("General Public License", "2")]),
    ("GPL-3.0", True, False, [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        GNU_NOTICE.format("General Public License", "3")]),
    ("LGPL-2.0", True, False, ["Licensed under the GNU Library General Public License, version 2."]),
    ("LGPL-2.1", True, False, [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU LGPL v2.1.",
        GNU_NOTICE.format("Lesser General Public License", "2.1")]),
    ("LGPL-3.0", True, False, [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU LGPL v3.",
        GNU_NOTICE.format("Lesser General Public License", "3")]),
    ("AGPL-3.0", True, False, [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU AGPL v3.",
        GNU_NOTICE.format("Affero General Public License", "3")]),
    ("GFDL-1.2", True, False, ["Licensed under the GNU Free Documentation License, Version 1.2."]),
    ("GFDL-1.3", True, False, ["Licensed under the GNU Free Documentation License, Version 1.3."]),
    ("CC-BY-4.0", True, True, [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-SA-4.0", True, False, [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]),
    ("CC-BY-NC-4.0", False, False, [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]),
    ("CC0-1.0", True, True, ["Licensed under CC0 1.0.", "Released under CC0 1.0 Universal."]),
    ("All rights reserved", False, False, ["All rights reserved."]),
]

# Spellings that mean the same in a licence text, as whole words after other normalisation.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "favour": "favor", "noninfringement": "non infringement",
    "merchantibility": "merchantability", "v2": "version 2", "v3": "version 3", "released": "licensed",
    "distributed": "licensed", "project": "work", "software": "work", "program": "work",
}


# Full texts by licence, in files beside this module.
FULL_TEXTS = {
    "Apache-2.0": "Apache-2.0", "Artistic-1.0": "Artistic", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "GPL-1.0": "GPL-1", "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3", "LGPL-2.0": "LGPL-2", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3", "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}
# Titles that stand above the terms of licences whose texts don't fix one.
TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)"], "ISC": ["The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
}

# Every known text holds one of these; other texts needn't be normalised.
CUE = r"(?i)licen[cs]e|permission|released|distributed|redistribut|free\s+software|public\s+domain|rights\s+reserved"

_RESERVED = "all rights reserved"
_COPYRIGHT = re.compile(r"[\W_]*(copyright\s*(\(c\)|©|\d|<|\[|by\b)|©|all rights reserved)")
_NOTICE = re.compile(r"[\W_]*((copyright\b|©|\(c\)).*\W)?all rights reserved\W*$")
_WORD = re.compile(r"[^\W_]+")
_LIST_MARK = re.compile(r"(?m)^[ \t]*(\d+[.)]|\(?[a-z]\))[ \t]+")
_PARAGRAPH_END = r"\n\s*\n"
# Places where a licence's text names the holder: the words before and after the name.
_HOLDERS = [(re.compile(rf"(\b{before}\b)|(\b{after}\b)|{_PARAGRAPH_END}".replace(" ", r"\s+")), f"{before} {after}")
            for before, after in (("neither the name of", "nor the names of"), ("provided by", "as is"),
                                  ("in no event shall", "be liable"))]
# Words by which a known text is looked up, and the least words of a full text.
_OPENING, _FULL = 3, 60


def _without_holder(text: str, places, usual: str) -> str:
    """The text without what stands between the words before and after a holder's name, within a paragraph."""
    parts, copied, start = [], 0, None
    for found in places.finditer(text):
        if found[1]:
            start = found.start()
        elif found[2] and start is not None:
            parts += [text[copied:start], usual]
            copied, start = found.end(), None
        elif not found[2]:
            start = None
    return "".join(parts) + text[copied:]


def canonical_words(text: str):
    """(words, line bounds, reserved): lower-case words without copyright lines, list marks, holders or spelling variants.

    Line bounds are the numbers of words before each line and at the end; ``reserved`` has those
    before each line that only reserves all rights.
    """
    text = text.lower()
    for places, usual in _HOLDERS:
        text = _without_holder(text, places, usual)
    words, bounds, reserved = [], [0], []
    for line in _LIST_MARK.sub("", text).split("\n"):
        if _COPYRIGHT.match(line):
            if _NOTICE.match(line):
                reserved.append(len(words))
            continue
        for word in _WORD.findall(line):
            words += EQUIVALENT[word].split() if word in EQUIVALENT else [word]
        if len(words) > bounds[-1]:
            bounds.append(len(words))
    return words, bounds, reserved


def _after_subject(words: list, start: int) -> int:
    """Where a statement goes on after "this work is" or "this is"."""
    for subject in (["this", "work", "is"], ["this", "is"]):
        if words[start:start + len(subject)] == subject:
            return start + len(subject)
    return start


def _variants(name: str, texts: list):
    """The texts by which a licence is known: with and without its title, and without its appendix."""
    yield from texts
    full = [t for t in texts if "\n\n" in t]
    if name in FULL_TEXTS:
        full.append((Path(__file__).parent / "licence_texts" / f"{FULL_TEXTS[name]}.txt").read_text("utf-8"))
        yield full[-1]
        terms, end, _ = full[-1].partition("END OF TERMS AND CONDITIONS")
        if end:
            yield terms
            yield terms + end
    if name in TITLES:
        for text in full:
            terms = text[text.lower().index("copyright"):]
            yield terms
            yield from (f"{title}\n\n{terms}" for title in TITLES[name])


def known_licences(spark: SparkSession) -> DataFrame:
    """(canonical, licence, commercial_use, relicensing) of every known text."""
    rows = set()
    for name, commercial, free, texts in KNOWN:
        for text in _variants(name, texts):
            words, _, reserved = canonical_words(text)
            canonical = " ".join(words[_after_subject(words, 0):]) or (_RESERVED if reserved else "")
            rows.add((canonical, name, commercial, free))
    return spark.createDataFrame(sorted(rows), "canonical string, licence string, commercial_use boolean, relicensing boolean")


def _digest(words: list) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def candidates(text: str, lengths: dict):
    """(digest, start, end, whole text or not) of each run of whole lines that may be a known text.

    ``lengths`` has the numbers of words of the known texts by their first words. A line that only reserves
    all rights has no words of its own, and starts and ends at the same place.
    """
    words, bounds, reserved = canonical_words(text)
    ends = set(bounds)
    for line in bounds[:-1]:
        for start in {line, _after_subject(words, line)}:
            for length in lengths.get(tuple(words[start:start + _OPENING]), ()):
                end = start + length
                if end in ends:
                    yield _digest(words[start:end]), start, end, line == 0 and end == len(words)
    for place in reserved:
        yield _digest(_RESERVED.split()), place, place, not words


def licence_scan(docs: DataFrame, known: DataFrame, carry=("doc_id",), text: str = "text") -> DataFrame:
    """The known licences that documents consist of or state.

    Digests of canonical lines are joined to those of the known texts. A known text has to fill one or more whole
    lines, wherever these are broken, so a licence above other text is found, and a mention within other prose is no
    statement. A notice that reserves all rights inside a full licence counts for nothing.
    Returns one row per document and licence: ``document`` (a struct of the carried columns),
    licence, commercial_use, relicensing, and whole_text (the document is nothing but the licence).
    Documents without a licence, and null or empty texts, give no row; an empty table gives none; rows with equal
    carried columns count once; long texts are looked at whole. ``known`` has the columns of ``known_licences``; its
    texts hold a ``CUE`` and are as few as licences are, so they are sent to every task.
    """
    lengths = {}
    split = F.split("canonical", " ")
    for r in known.select(F.slice(split, 1, _OPENING).alias("opening"), F.size(split).alias("length")).distinct().collect():
        lengths.setdefault(tuple(r.opening), []).append(r.length)

    def scan(batches):
        for batch in batches:
            found = [(i, hashlib.sha256(value.encode()).digest(), *candidate)
                     for i, value in enumerate(batch.column("text").to_pylist()) for candidate in candidates(value, lengths)]
            if found:
                row, body, digest, start, end, whole = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "document": batch.column("document").take(pa.array(row)), "body": pa.array(body, pa.binary()),
                    "digest": pa.array(digest, pa.string()), "start": pa.array(start, pa.int32()),
                    "end": pa.array(end, pa.int32()), "whole_text": pa.array(whole, pa.bool_())})

    rows = docs.where(F.col(text).rlike(CUE)).select(struct_of(docs, carry).alias("document"), F.col(text).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"document {kind}, body binary, digest string, start int, end int, whole_text boolean")
    terms = ["licence", "commercial_use", "relicensing"]
    matches = found.join(F.broadcast(known.select(F.sha2("canonical", 256).alias("digest"), *terms)), "digest")
    # Each text's matches together, to tell whether a notice lies inside a full licence.
    stated = matches.groupBy("document", "body").agg(F.collect_set(F.struct("start", "end", "whole_text", *terms)).alias("found"))
    full = F.filter("found", lambda m: m["end"] - m["start"] >= _FULL)
    valid = F.filter("found", lambda m: (m["end"] > m["start"]) | ~F.exists(
        full, lambda f: (f["start"] <= m["start"]) & (m["start"] < f["end"])))
    return stated.select("document", F.explode(valid).alias("m")).select("document", "m.*").groupBy(
        "document", *terms).agg(F.max("whole_text").alias("whole_text"))
