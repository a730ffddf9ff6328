"""Signature rules for licences: names, the phrases that grant them, and passages of their texts.

Patterns match normalised text: lower-case words of letters and digits with one
space between them, so "GPL-3.0-or-later" reads "gpl 3 0 or later". Each rule
has a keyword with which a word of every match begins.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature: what a match means and how far it is to be trusted."""

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False


# Priorities, highest first: fixed phrases and passages of the licence itself, identifiers, grants, mere names.
TEXT, TAG, GRANT, NAME = 4, 3, 2, 1
STRENGTH = {TEXT: 1.0, TAG: 0.95, GRANT: 0.9, NAME: 0.6}

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_CC = "(?:creative commons )?cc"
_LATER = "(?: 0)?(?: only| or later| or newer)?"

# Label: keyword, and the ways in which people write the licence's name.
NAMES = {
    "mit": ("mit", "mit"),
    "expat": ("expat", "expat"),
    "mit-0": ("mit", "mit (?:0|no attribution)"),
    "x11": ("x11", "x11"),
    "apache-1.0": ("apache", "apache(?: software)?(?: license)?(?: version)? v?1 0"),
    "apache-1.1": ("apache", "apache(?: software)?(?: license)?(?: version)? v?1 1"),
    "apache-2": ("apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    "bsd-1-clause": ("bsd", "(?:(?:1|one) clause bsd|bsd (?:1|one) clause)"),
    "bsd-2-clause": ("bsd", "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)"),
    "bsd-3-clause": ("bsd", "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd|revised bsd)"),
    "bsd-4-clause": ("bsd", "(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)"),
    "bsd": ("bsd", "bsd(?: style)?"),
    "freebsd": ("freebsd", "freebsd"),
    "0bsd": ("0bsd", "0bsd"),
    "0bsd-long": ("bsd", "(?:(?:0|zero) clause bsd|bsd (?:0|zero) clause)"),
    "isc": ("isc", "isc"),
    "gpl-1": ("gpl", f"gpl(?: version)? v?1{_LATER}"),
    "gpl-2": ("gpl", f"gpl(?: version)? ?v?2{_LATER}"),
    "gpl-3": ("gpl", f"gpl(?: version)? ?v?3{_LATER}"),
    "gpl": ("gpl", "gpl"),
    "gpl-2-long": ("general public", f"general public license(?: as published by the free software foundation)?(?: version)? v?2{_LATER}"),
    "gpl-3-long": ("general public", f"general public license(?: as published by the free software foundation)?(?: version)? v?3{_LATER}"),
    "gpl-long": ("general public", "general public"),
    "lgpl-2": ("lgpl", f"lgpl(?: version)? ?v?2{_LATER}"),
    "lgpl-2.1": ("lgpl", "lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    "lgpl-3": ("lgpl", f"lgpl(?: version)? ?v?3{_LATER}"),
    "lgpl": ("lgpl", "lgpl"),
    "lgpl-long": ("lesser general public", "lesser general public"),
    "agpl-3": ("agpl", f"agpl(?: version)? ?v?3{_LATER}"),
    "agpl": ("agpl", "agpl"),
    "agpl-long": ("affero general public", "affero general public"),
    "gfdl": ("free documentation", "free documentation"),
    "gfdl-1.3": ("gfdl", "gfdl(?: v?1 [123])?(?: only| or later)?"),
    "mpl-1.1": ("mozilla", "mozilla public(?: license)?(?: version)? v?1 [01]"),
    "mpl-2": ("mozilla", "mozilla public(?: license)?(?: version)? v?2(?: 0)?"),
    "mpl": ("mpl", "mpl(?: v?[12](?: [01])?)?"),
    "epl-1": ("eclipse public", "eclipse public(?: license)?(?: version)? v?1(?: 0)?"),
    "epl-2": ("eclipse public", "eclipse public(?: license)?(?: version)? v?2(?: 0)?"),
    "epl": ("epl", "epl(?: v?[12](?: 0)?)?"),
    "edl-1": ("eclipse distribution", "eclipse distribution(?: license)?(?: v?1(?: 0)?)?"),
    "cddl-1": ("cddl", "cddl(?: v?1 [01])?"),
    "cddl-long": ("common development and distribution", "common development and distribution"),
    "cpl-1": ("common public", "common public(?: license)?(?: version)?(?: 1 0)?"),
    "cpal-1": ("common public attribution", "common public attribution"),
    "eupl": ("eupl", "eupl(?: v?1 [012])?"),
    "eupl-long": ("european union public", "european union public"),
    "artistic-1": ("artistic", "artistic(?: license)? v?1(?: 0)?"),
    "artistic-2": ("artistic", "artistic(?: license)? v?2(?: 0)?"),
    "artistic": ("artistic", "artistic"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "libpng": ("libpng", "libpng"),
    "boost-1": ("boost", "boost(?: software)?(?: license)?(?: version)?(?: v?1(?: 0)?)?"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "beerware": ("beer", "beer ?ware"),
    "psf-2": ("python software foundation", "python software foundation"),
    "php-3": ("php", "php(?: v?3(?: 01?)?)?"),
    "ruby": ("ruby", "ruby"),
    "perl": ("perl", "perl"),
    "openssl": ("openssl", "openssl"),
    "postgresql": ("postgresql", "postgresql"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    "w3c": ("w3c", "w3c(?: software(?: notice and)?)?"),
    "json": ("json", "json"),
    "curl": ("curl", "curl"),
    "ijg": ("jpeg group", "independent jpeg group"),
    "vim": ("vim", "vim"),
    "tcl": ("tcl", "tcl(?: tk)?"),
    "icu": ("icu", "icu"),
    "unicode": ("unicode", "unicode(?: data files and software)?"),
    "afl-3": ("academic free", "academic free(?: license)?(?: version)?(?: v?[123] [012])?"),
    "osl-3": ("open software", "open software(?: license)?(?: version)?(?: v?[123] [01])?"),
    "apsl-2": ("apple public source", "apple public source(?: license)?(?: version)?(?: v?[12] [012])?"),
    "qpl-1": ("q public", "q public"),
    "ms-pl": ("microsoft public", "microsoft public"),
    "ms-rl": ("microsoft reciprocal", "microsoft reciprocal"),
    "sleepycat": ("sleepycat", "sleepycat"),
    "sspl-1": ("server side public", "server side public"),
    "busl-1.1": ("business source", "business source(?: license)?(?: v?1 [01])?"),
    "elastic-2": ("elastic", "elastic(?: license)? v?2(?: 0)?"),
    "odbl-1": ("open database", "open database"),
    "odc-by-1": ("open data commons", "open data commons attribution"),
    "pddl-1": ("public domain dedication", "public domain dedication and"),
    "cecill": ("cecill", "cecill(?: [bc])?(?: v?[12](?: [01])?)?"),
    "upl-1": ("universal permissive", "universal permissive"),
    "mulan-psl-2": ("mulan", "mulan(?: permissive software| psl)(?: v?2)?"),
    "blueoak-1": ("blue oak", "blue oak model"),
    "ecl-2": ("educational community", "educational community"),
    "ofl-1.1": ("ofl", "(?:sil )?ofl(?: v?1 [01])?"),
    "ofl-long": ("open font", "(?:sil )?open font"),
    "ipl-1": ("ibm public", "ibm public"),
    "zpl-2": ("zope public", "zope public"),
    "openrail": ("openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    "llama": ("llama", "llama(?: [234])?(?: [0-9])?(?: community)?"),
    "cc0-1": ("cc0", "cc0(?: v?1(?: 0)?)?(?: universal)?"),
    "cc-by": ("cc by", f"{_CC} by(?: [1234] [05])?"),
    "cc-by-sa": ("cc by sa", f"{_CC} by sa(?: [1234] [05])?"),
    "cc-by-nd": ("cc by nd", f"{_CC} by nd(?: [1234] [05])?"),
    "cc-by-nc": ("cc by nc", f"{_CC} by nc(?: [1234] [05])?"),
    "cc-by-nc-sa": ("cc by nc sa", f"{_CC} by nc sa(?: [1234] [05])?"),
    "cc-by-nc-nd": ("cc by nc nd", f"{_CC} by nc nd(?: [1234] [05])?"),
    "cc-by-sa-long": ("creative commons attribution share", "creative commons attribution share ?alike(?: [1234] [05])?"),
    "cc-by-nc-long": ("creative commons attribution non", "creative commons attribution non ?commercial(?: [1234] [05])?"),
    "cc-by-long": ("creative commons attribution", "creative commons attribution(?: [1234] [05])?"),
}

# Passages that stand in the licence's own text or notice.
PASSAGES = {
    "mit": [
        ("permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"
                                         "(?= of this software and associated documentation files)"),
    ],
    "bsd": [
        ("redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
        ("neither the name", r"neither the names? of (?:\S+ ){1,12}nor the names of (?:its|their|any) contributors"),
    ],
    "isc": [
        ("permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ],
    "apache-2": [
        ("apache", "www apache org licenses license 2 0"),
        ("you may not use this file", "you may not use this file except in compliance with the license"),
    ],
    "gpl": [
        ("free software", "this (?:program|library) is free software you can redistribute it and or modify it under the terms of the gnu"),
        ("gnu org", "www gnu org licenses"),
    ],
    "mpl-2": [
        ("source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
        ("mozilla", "mozilla org mpl 2 0"),
    ],
    "boost-1": [("boost", "www boost org license 1 0")],
    "zlib": [("as is", "this software is provided as is without any express or implied warranty in no event will the authors")],
    "unlicense": [("unencumbered", "this is free and unencumbered software released into the public domain")],
    "public-domain": [("public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain")],
    "cc-by": [("creativecommons", "creativecommons org licenses by [1234] [05]")],
    "cc-by-sa": [("creativecommons", "creativecommons org licenses by sa [1234] [05]")],
    "cc-by-nd": [("creativecommons", "creativecommons org licenses by nd [1234] [05]")],
    "cc-by-nc": [("creativecommons", "creativecommons org licenses by nc [1234] [05]")],
    "cc-by-nc-sa": [("creativecommons", "creativecommons org licenses by nc sa [1234] [05]")],
    "cc-by-nc-nd": [("creativecommons", "creativecommons org licenses by nc nd [1234] [05]")],
    "cc0-1": [("creativecommons", "creativecommons org publicdomain zero 1 0")],
    "all-rights-reserved": [("all rights reserved", "all rights reserved")],
}

# Ways to write a name in full that stand for a label above.
SAME_LICENCE = {
    "expat": "mit", "freebsd": "bsd-2-clause", "0bsd-long": "0bsd", "gpl-2-long": "gpl-2", "gpl-3-long": "gpl-3", "gpl-long": "gpl", "lgpl-long": "lgpl", "agpl-long": "agpl",
    "cddl-long": "cddl-1", "eupl-long": "eupl", "ofl-long": "ofl-1.1", "cc-by-sa-long": "cc-by-sa",
    "cc-by-nc-long": "cc-by-nc", "cc-by-long": "cc-by",
}

_VERB = "(?:licen[sc]ed|released|distributed|published|available|provided|covered|shared|redistributed|offered)"
_GRANT = rf"{_VERB} (?:\S+ )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?(?:%s)(?: international)?(?: public)?(?: licen[sc]e)?"
_TAG = r"(?:spdx license identifier|license expression|licen[sc]e|licen[sc]es) (?:%s)"
_NAME = r"(?:gnu )?(?:%s) (?:public )?licen[sc]e"


def _named(pattern: str) -> str:
    """The name with the word "license" behind it or, as in "apache license 2", within it."""
    if "license" not in pattern:
        return _NAME % pattern
    return f"(?:(?:gnu )?{pattern.replace('(?: license)?', ' license')}|{_NAME % pattern})"


def all_rules() -> list[Rule]:
    """Every rule in order; of equal matches with equal priority the earlier rule counts."""
    rules = [Rule(label, phrase, phrase, TEXT, base=True) for phrase, label in PHRASES.items()]
    rules += [Rule(label, keyword, pattern, TEXT) for label, found in PASSAGES.items() for keyword, pattern in found]
    for priority, framed in ((TAG, _TAG.__mod__), (GRANT, _GRANT.__mod__), (NAME, _named)):
        rules += [Rule(SAME_LICENCE.get(name, name), keyword, framed(pattern), priority)
                  for name, (keyword, pattern) in NAMES.items()]
    return rules
