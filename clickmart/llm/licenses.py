"""License scan: ordered signature rules over the words of a text.

Every rule is a pattern with a keyword that a text must hold before the
pattern is tried. Rules have priorities; where detections overlap, one that
lies inside another of the same or a higher priority is dropped, so "GNU
General Public License" is not found again within "GNU Lesser General Public
License, version 3".
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickmart.llm.texts import struct_array

#: Label, keyword and name of each license, as lower-case words with single spaces.
NAMES = """
apache-2        apache     apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?
apache-1.1      apache     apache(?: software)?(?: license)?(?: version| v)? ?1 1
mit-0           mit        mit (?:0|no attribution)
mit             mit        (?:mit|mit x11|x11 mit)(?: license)?
mit             expat      expat(?: license)?
x11             x11        x11(?: license)?
agpl-3          affero     gnu affero general public license(?: version| v)? ?3(?: 0)?
agpl-3          agpl       agpl(?: version| v)? ?3(?: 0)?
agpl            affero     gnu affero general public license
lgpl-3          lesser     gnu lesser general public license(?: version| v)? ?3(?: 0)?
lgpl-2.1        lesser     gnu lesser general public license(?: version| v)? ?2 1
lgpl-3          lgpl       lgpl(?: version| v)? ?3(?: 0)?
lgpl-2.1        lgpl       lgpl(?: version| v)? ?2 1
lgpl            lesser     gnu lesser general public license
lgpl-2          library    gnu library general public license(?: version| v)? ?2(?: 0)?
gpl-3           general    gnu general public license(?: version| v)? ?3(?: 0)?
gpl-2           general    gnu general public license(?: version| v)? ?2(?: 0)?
gpl-1           general    gnu general public license(?: version| v)? ?1(?: 0)?
gpl-3           gpl        (?:gnu )?gpl(?: version| v)? ?3(?: 0)?
gpl-2           gpl        (?:gnu )?gpl(?: version| v)? ?2(?: 0)?
gpl             general    gnu general public license
gpl             gpl        gnu gpl
gfdl-1.3        free       gnu free documentation license(?: version| v)? ?1 3
gfdl-1.2        free       gnu free documentation license(?: version| v)? ?1 2
gfdl            free       gnu free documentation license
bsd-4-clause    bsd        (?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?
bsd-3-clause    bsd        (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?
bsd-2-clause    bsd        (?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?
bsd-2-clause    freebsd    freebsd license
0bsd            bsd        (?:0bsd|zero clause bsd|bsd zero clause)(?: license)?
bsd             bsd        bsd(?: style)? license
mpl-2           mozilla    mozilla public license(?: version| v)? ?2(?: 0)?
mpl-1.1         mozilla    mozilla public license(?: version| v)? ?1 1
mpl-2           mpl        mpl(?: version| v)? ?2(?: 0)?
mpl             mozilla    mozilla public license
epl-2           eclipse    eclipse public license(?: version| v)? ?2(?: 0)?
epl-1           eclipse    eclipse public license(?: version| v)? ?1(?: 0)?
epl             eclipse    eclipse public license
eupl-1.2        european   european union public licen[cs]e(?: version| v)? ?1 2
eupl            european   european union public licen[cs]e
cddl-1.1        common     common development and distribution license(?: version| v)? ?1 1
cddl-1          common     common development and distribution license(?: version| v)? ?1(?: 0)?
cpl-1           common     common public license(?: version| v)? ?1(?: 0)?
artistic-2      artistic   artistic license(?: version| v)? ?2(?: 0)?
artistic-1      artistic   artistic license(?: version| v)? ?1(?: 0)?
artistic        artistic   artistic license
boost-1         boost      boost software license(?: version| v)?(?: ?1(?: 0)?)?
isc             isc        isc(?: license)?
zlib            zlib       zlib(?: libpng)?(?: license)?
libpng          libpng     libpng license
unlicense       unlicense  unlicense
wtfpl           wtfpl      wtfpl
python-2        python     (?:python software foundation|python) license(?: version| v)?(?: ?2(?: 0)?)?
python-2        psf        psf license(?: version| v)?(?: ?2(?: 0)?)?
php-3           php        php license(?: version| v)? ?3(?: 01?)?
ruby            ruby       ruby license
postgresql      postgresql postgresql licen[cs]e
openssl         openssl    openssl license
ms-pl           microsoft  microsoft public license
ms-rl           microsoft  microsoft reciprocal license
ofl-1.1         font       (?:sil )?open font license(?: version| v)?(?: ?1 1)?
odbl            odbl       odbl(?: ?1 0)?
odbl            database   open (?:data commons open )?database license
odc-by          commons    open data commons attribution license
pddl            commons    open data commons public domain dedication and license
osl-3           osl        osl 3 0
osl-3           open       open software license(?: version| v)? ?3(?: 0)?
afl-3           academic   academic free license(?: version| v)? ?3(?: 0)?
ncsa            ncsa       (?:university of illinois )?ncsa(?: open source license)?
upl-1           upl        upl(?: ?1 0)?
bsl-1.1         business   business source license(?: version| v)?(?: ?1 1)?
sspl-1          server     server side public license(?: version| v)?(?: ?1)?
elastic-2       elastic    elastic license(?: version| v)? ?2(?: 0)?
openrail        openrail   (?:creativeml )?openrail(?: ?[ms]| ?\\+\\+)*(?: license)?
cc0             cc0        cc0(?: ?1 0)?(?: universal)?
cc-by-nc-sa     cc         cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd     cc         cc by nc nd(?: [1-4] [05])?
cc-by-nc        cc         cc by nc(?: [1-4] [05])?
cc-by-sa        cc         cc by sa(?: [1-4] [05])?
cc-by-nd        cc         cc by nd(?: [1-4] [05])?
cc-by           cc         cc by(?: [1-4] [05])?
cc-by-nc-sa     creative   creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc-nd     creative   creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by-nc        creative   creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-sa        creative   creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-nd        creative   creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?
cc-by           creative   creative commons attribution(?: [1-4] [05])?
""".strip().splitlines()

#: Label and SPDX identifier, as words, of licenses whose identifier is not one of the names.
IDENTIFIERS = """
epl-2           epl 2 0
epl-1           epl 1 0
eupl-1.2        eupl 1 2
eupl            eupl 1 [01]
cddl-1.1        cddl 1 1
cddl-1          cddl 1 0
cpl-1           cpl 1 0
artistic-2      artistic 2 0
artistic-1      artistic 1 0(?: perl| cl8)?
mpl-1.1         mpl 1 1
mpl             mpl 1 0
lgpl-2          lgpl 2 0
gpl-1           gpl 1 0
agpl            agpl 1 0
gfdl-1.3        gfdl 1 3
gfdl-1.2        gfdl 1 2
gfdl            gfdl 1 1
boost-1         bsl 1 0
libpng          libpng(?: 2 0)?
python-2        (?:python|psf) 2 0
php-3           php 3 01?
ruby            ruby
postgresql      postgresql
openssl         openssl
ms-pl           ms pl
ms-rl           ms rl
ofl-1.1         ofl 1 1
odc-by          odc by 1 0
pddl            pddl 1 0
afl-3           afl 3 0
bsl-1.1         busl 1 1
sspl-1          sspl 1 0
elastic-2       elastic 2 0
""".strip().splitlines()

#: How a name can stand in a text, from the surest form to the weakest, with the confidence in each.
#: An identifier can be one of several, joined by "or" and "and"; then only the part in brackets is the detection.
FORMS = (
    ("identifier", 1.0, "spdx license identifier (?:(?:(?!or |and )\\S+ ){1,6}(?:or|and) )*({})"),
    ("grant", 0.9, "(?:licensed|released|distributed|published|available|use it|provided|made available) "
                   "(?:to you )?under (?:the )?(?:terms of (?:the )?)?(?:an? )?{}(?: licen[cs]e)?"),
    ("notice", 0.7, "(?:licen[cs]e|under the|subject to the|see the) {}|{} (?:licen[cs]ed?|terms|notice)"),
)
#: The weakest form of names that projects or institutes have too.
SHARED_NAME_NOTICE = "licen[cs]e {}|{} licen[cs]ed?"
SHARED_NAMES = {"apache-2", "apache-1.1", "mit", "x11", "isc", "zlib", "ncsa"}

#: Names that also mean something else where they stand alone.
AMBIGUOUS = {"artistic"}

#: Label, keyword and wording of passages that a license is known by.
WORDINGS = """
mit             granted       permission is hereby granted free of charge to any person obtaining a copy
isc             permission    permission to use copy modify and or distribute this software for any purpose
bsd             redistribution redistribution and use in source and binary forms with or without modification
gpl             redistribute  you can redistribute it and or modify it under the terms of the gnu general public license
apache-2        compliance    you may not use this file except in compliance with the license
public-domain   domain        (?:released into|dedicated to|in) the public domain
unlicense       unencumbered  this is free and unencumbered software released into the public domain
proprietary     rights        all rights reserved
proprietary     confidential  (?:proprietary and confidential|confidential and proprietary)
proprietary     prohibited    (?:unauthori[sz]ed )?(?:copying|reproduction|redistribution) (?:of this \\w+ )?is (?:strictly )?prohibited
""".strip().splitlines()

#: Says little beside a license, as most of them carry it too.
RESERVED = b"all rights reserved"

#: Phrases that count wherever they stand, whatever else overlaps them.
PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


class Rule(NamedTuple):
    label: str
    name: str
    priority: int
    confidence: float
    pattern: re.Pattern


def full_name(label: str, name: str) -> str | None:
    """The form of a name that tells a license by itself, as in a heading, if it has one."""
    full = name.replace("(?: license)?", " license")
    clear = "licen" in full or full.startswith("creative commons")
    return full if clear and label not in AMBIGUOUS else None


def rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword, each name in each form and, if clear, alone; a lower priority number wins."""
    found: dict[bytes, list[Rule]] = {}
    for line in WORDINGS:
        label, keyword, wording = line.split(None, 2)
        pattern = re.compile(rb"(?<= )(?:%s)(?= )" % wording.encode())
        found.setdefault(keyword.encode(), []).append(Rule(label, "wording", 1, 0.8, pattern))
    for line in NAMES:
        label, keyword, name = line.split(None, 2)
        for priority, (form, confidence, frame) in enumerate(FORMS):
            if form == "notice" and label in SHARED_NAMES:
                frame = SHARED_NAME_NOTICE
            pattern = re.compile(rb"(?<= )(?:%s)(?= )" % frame.replace("{}", f"(?:{name})").encode())
            found.setdefault(keyword.encode(), []).append(Rule(label, form, priority, confidence, pattern))
        if full := full_name(label, name):
            pattern = re.compile(rb"(?<= )(?:%s)(?= )" % full.encode())
            found[keyword.encode()].append(Rule(label, "name", len(FORMS), 0.6, pattern))
    for line in IDENTIFIERS:
        label, identifier = line.split(None, 1)
        form, confidence, frame = FORMS[0]
        pattern = re.compile(rb"(?<= )(?:%s)(?= )" % frame.replace("{}", f"(?:{identifier})").encode())
        found.setdefault(b"spdx", []).append(Rule(label, form, 0, confidence, pattern))
    return found


RULES = rules()
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in range(256)
)

DETECTION = StructType(
    [StructField("label", StringType()), StructField("rule", StringType())]
    + [StructField(name, LongType()) for name in ("first_word", "end_word")]
)
RESULT = StructType(
    [StructField(name, LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [StructField(name, StringType()) for name in ("base_labels", "labels")]
    + [StructField("score", DoubleType()), StructField("detections", ArrayType(DETECTION))]
)


def detections(line: bytes) -> list[tuple[int, int, Rule]]:
    """What the rules find in a line of words with a space around each, without what others contain."""
    found = [
        (*match.span(match.lastindex or 0), rule)
        for keyword, keyed in RULES.items()
        if keyword in line
        for rule in keyed
        for match in rule.pattern.finditer(line)
    ]
    kept: list[tuple[int, int, Rule]] = []
    furthest: dict[int, int] = {}
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].priority)):
        # Earlier starts come first, so a detection is contained if one of them reaches its end.
        if not any(reach >= end for priority, reach in furthest.items() if priority <= rule.priority):
            kept.append((start, end, rule))
        furthest[rule.priority] = max(furthest.get(rule.priority, 0), end)
    licensed = [found for found in kept if line[found[0] : found[1]] != RESERVED]
    return licensed or kept


def places(line: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which the words of a phrase stand one after another."""
    found, at, word, counted = [], line.find(b" %s " % phrase), 0, 0
    while at >= 0:
        word, counted = word + line.count(b" ", counted, at), at
        found.append(word)
        at = line.find(b" %s " % phrase, at + 1)
    return found


def scan(text: bytes) -> tuple:
    words = text.translate(LETTERS).split()
    line = b" %s " % b" ".join(words)
    base = [(word, label) for phrase, label in PHRASES.items() for word in places(line, phrase)]
    found = detections(line)
    starts, base_labels = [word for word, _ in base], {label for _, label in base}
    return (
        len(words),
        len(base),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {rule.label for _, _, rule in found})),
        max([0.9 if base else 0.0, *(rule.confidence for _, _, rule in found)]),
        [(r.label, r.name, line.count(b" ", 0, a) - 1, line.count(b" ", 0, b)) for a, b, r in found],
    )


@F.arrow_udf(RESULT)
def scanned(texts: pa.Array) -> pa.Array:
    return struct_array(texts, RESULT, scan)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with one more column, the struct `license`.

    It holds n_words; n_base, first_word and last_word (how many of the plain
    `PHRASES` the text has, and where the first and last one start);
    base_labels (their labels) and labels (those and the rules' labels), both
    sorted and joined by commas; score, the confidence in the surest
    detection, 0 without any; and detections, each with label, rule and the
    words from first_word up to end_word.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII. A null or empty text has none. A column that is already
    called `license` is replaced.
    """
    return docs.withColumn("license", scanned(F.col(text)))
