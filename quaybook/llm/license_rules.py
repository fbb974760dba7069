"""Sentence patterns and matching rules that the licence scanner uses to detect common licences and notices.

Sentence patterns are regular expressions over normalised text: lowercased, with words and numbers separated by single
spaces, British spellings converted to American, and "version" removed before a number. For example, "GPLv3.0" becomes
``gpl 3 0``. Normalisation also inserts ``_under_`` before each licence that a sentence declares, and replaces negated
declarations with ``_not_under_``.
"""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
WEAK_COPYLEFT = "weak_copyleft"
COPYLEFT = "copyleft"
UNKNOWN = "unknown"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"
CATEGORIES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    WEAK_COPYLEFT,
    COPYLEFT,
    UNKNOWN,
    RESTRICTED,
    PROPRIETARY,
)
"""Licence categories, ordered from least to most restrictive."""

CUE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistributions",
    "endorse",
    "advertising",
    "domain",
    "under",
)
"""Word stems used as a prefilter: sentences without any are skipped. Every known licence sentence contains one."""


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence identifiers to a licence and its category.

    ``sentences`` lists the steps in order. A step is a set of alternatives separated by ``|``, or several such sets
    joined by ``+``. A trailing ``?`` makes a step optional. A trailing ``*`` matches any number of the step's
    sentences, with no limit on the gap between them.
    """

    license: str
    category: str
    sentences: str


_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_GFDL = "(?:gnu )?(?:free documentation license|g?fdl)"
_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# Category and name pattern of each licence. Order matters: a name must precede any shorter name that is its prefix.
_LICENSE_NAMES = {
    "AGPL-3.0": (COPYLEFT, _AGPL),
    "LGPL-3.0": (WEAK_COPYLEFT, f"{_LGPL}{_PUBLISHER} 3"),
    "LGPL-2.1": (WEAK_COPYLEFT, f"{_LGPL}{_PUBLISHER} 2 1"),
    "LGPL-2.0": (WEAK_COPYLEFT, f"{_LGPL}{_PUBLISHER} 2"),
    "LGPL": (WEAK_COPYLEFT, _LGPL),
    "GPL-3.0": (COPYLEFT, f"{_GPL}{_PUBLISHER} 3"),
    "GPL-2.0": (COPYLEFT, f"{_GPL}{_PUBLISHER} 2"),
    "GPL-1.0": (COPYLEFT, f"{_GPL}{_PUBLISHER} 1"),
    "GPL": (COPYLEFT, _GPL),
    "GFDL-1.3": (COPYLEFT, f"{_GFDL} 1 3"),
    "GFDL-1.2": (COPYLEFT, f"{_GFDL} 1 2"),
    "GFDL": (COPYLEFT, _GFDL),
    "MPL-1.1": (WEAK_COPYLEFT, "(?:mozilla public license|mpl) 1 1"),
    "MPL-2.0": (WEAK_COPYLEFT, "(?:mozilla public license|mpl) 2"),
    "EPL-2.0": (WEAK_COPYLEFT, "(?:eclipse public license|epl) 2"),
    "EPL-1.0": (WEAK_COPYLEFT, "(?:eclipse public license|epl) 1"),
    "Apache-2.0": (PERMISSIVE, "apache (?:software )?(?:license )?2"),
    "MIT": (PERMISSIVE, "(?:mit|expat)"),
    "BSD-3-Clause": (PERMISSIVE, "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "BSD-2-Clause": (PERMISSIVE, "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD": (PERMISSIVE, "bsd (?:style )?license"),
    "ISC": (PERMISSIVE, "isc"),
    "Artistic": (WEAK_COPYLEFT, "artistic (?:license|[12])"),
    "CC-BY-NC-ND": (RESTRICTED, f"{_CC_BY} {_NC} {_ND}"),
    "CC-BY-NC-SA": (RESTRICTED, f"{_CC_BY} {_NC} {_SA}"),
    "CC-BY-NC-4.0": (RESTRICTED, f"{_CC_BY} {_NC} 4"),
    "CC-BY-NC": (RESTRICTED, f"{_CC_BY} {_NC}"),
    "CC-BY-ND": (RESTRICTED, f"{_CC_BY} {_ND}"),
    "CC-BY-SA-4.0": (COPYLEFT, f"{_CC_BY} {_SA} 4"),
    "CC-BY-SA": (COPYLEFT, f"{_CC_BY} {_SA}"),
    "CC-BY-4.0": (PERMISSIVE, f"{_CC_BY} 4"),
    "CC-BY": (PERMISSIVE, _CC_BY),
    "CC0-1.0": (PUBLIC_DOMAIN, "(?:creative commons )?(?:cc0|cc zero)"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
}

_LICENSE_NAME_PATTERN = (
    rf"(?:{'|'.join(pattern for _, pattern in _LICENSE_NAMES.values())})\b"
)
_NAME_SUFFIX = "(?: (?:[0-9]+|licenses?|only|or later|international|unported)\\b){0,8}"
_TERMS = "(?:either |both )?(?:the terms (?:and conditions )?of )?(?:either |both )?(?:the |an? )?"
_GRANT = "(?:licensed|released|distributed|published|provided|available|modify it|modify this document|but) under"
_DEDICATION = "(?:dedicated to|released into|placed in|this (?:work|file|code) is in) the public domain"
_NEGATION = (
    "(?:not|never|no longer|cannot|neither|nor|[a-z]+n t) "
    "(?:(?:be|been|being|to|yet|ever|or|(?!only)[a-z]+(?:ly|ed)) ){0,5}"
)
_SPDX_TAG = "spdx license identifier "
_CONJUNCTION = "(?:and or|and|or|as well as) (?:under )?"

# MIT and ISC are also institution names, so they only match next to licence wording or at the end of a sentence.
_NOT_INSTITUTION = f"(?!(?:mit|expat|isc) (?!(?:open source )?licens|(?:{_CONJUNCTION})?{_TERMS}{_LICENSE_NAME_PATTERN}))"
_DECLARATION = rf"\b(?:{_SPDX_TAG}|^license |licensed under {_TERMS}|{_GRANT} {_TERMS}{_NOT_INSTITUTION})"
_CONTINUATION = rf"\G(?!^)( )(?:{_CONJUNCTION}{_TERMS}|{_TERMS}{_NOT_INSTITUTION})"

NORMALISATION_STEPS = (
    (r"(?m)^[^\p{L}\n]*licen[cs]e[ \t\"']*[:=]", f" {_SPDX_TAG}"),
    (r"(?:spdx.license.identifier|\G(?!^))[^\n]{0,200}? (?:and|or) ", f"$0{_SPDX_TAG}"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\blicenc(?=e|ing)", "licens"),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) ?(?=\d)", " "),
    (" +", " "),
    ("^ | $", ""),
    (rf"\b{_NEGATION}(?!but)(?:{_GRANT}|{_DEDICATION})\b", "_not_under_"),
    (
        f"(?:{_DECLARATION}|{_CONTINUATION})({_LICENSE_NAME_PATTERN}{_NAME_SUFFIX})",
        "$1_under_ $2",
    ),
)
"""Regex (pattern, replacement) pairs, applied in order to a lowercased sentence."""

# Sentence identifiers and their patterns, taken from the original licence texts. Earlier entries take priority on ties.
SENTENCE_PATTERNS = {
    **{
        f"under:{name}": f"_under_ {pattern}"
        for name, (_, pattern) in _LICENSE_NAMES.items()
    },
    "under:other": "licensed under|spdx license identifier",
    "denial": "_not_under_",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_title": "apache license 2 0 january 2004",
    "gpl3_title": "gnu general public license 3 29 june 2007",
    "gpl2_title": "gnu general public license 2 june 1991",
    "gpl1_title": "gnu general public license 1 february 1989",
    "agpl3_title": "gnu affero general public license 3 19 november 2007",
    "lgpl3_title": "gnu lesser general public license 3 29 june 2007",
    "lgpl21_title": "gnu lesser general public license 2 1 february 1999",
    "lgpl2_title": "gnu library general public license 2 june 1991",
    "gfdl13_title": "gnu free documentation license 1 3 3 november 2008",
    "gfdl12_title": "gnu free documentation license 1 2 november 2002",
    "mpl2_title": "^mozilla public license 2 0$",
    "mpl11_title": "^mozilla public license 1 1$",
    "artistic_preamble": "such that the copyright holder maintains some semblance of artistic control",
    "cc0_waiver": "unconditionally waives abandons and surrenders all of affirmer s copyright and related rights",
    "gpl_end": "general public license instead of this license",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "mpl_terms": "this source code form is subject to the terms of the mozilla public license 2",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "public_domain": _DEDICATION,
    "copyright": "copyright (?:c )?[12][0-9]{3}",
    "all_rights": "all rights reserved",
}

# "All rights reserved" is part of the copyright line if it directly precedes a licence, or follows a licence and a
# copyright line.
_HEADING = "copyright? all_rights?"
_FOOTING = "copyright+all_rights?"

# Full GNU licence texts are identified by title. Each mentions licensing in its body and ends with a sample notice.
_GNU_TITLES = {
    "GPL-3.0": "gpl3_title",
    "GPL-2.0": "gpl2_title",
    "GPL-1.0": "gpl1_title",
    "AGPL-3.0": "agpl3_title",
    "LGPL-3.0": "lgpl3_title",
    "LGPL-2.1": "lgpl21_title",
    "LGPL-2.0": "lgpl2_title",
    "GFDL-1.3": "gfdl13_title",
    "GFDL-1.2": "gfdl12_title",
}
_CUSTOM_TERMS = "copyright|denial|under:other"

# Rules are applied in this order, and each consumes the sentences that it matches.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_HEADING} bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, f"{_HEADING} bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_HEADING} bsd_source bsd_binary"),
    LicenseRule("MIT", PERMISSIVE, f"{_HEADING} mit_grant mit_notice"),
    LicenseRule("MIT-0", PERMISSIVE, f"{_HEADING} mit_grant"),
    LicenseRule("ISC", PERMISSIVE, f"{_HEADING} isc_grant isc_notice"),
    LicenseRule("0BSD", PERMISSIVE, f"{_HEADING} isc_grant"),
    LicenseRule(
        "Apache-2.0",
        PERMISSIVE,
        f"{_HEADING} under:Apache-2.0|apache_title apache_compliance? apache_copy? {_FOOTING}",
    ),
    *(
        LicenseRule(
            name,
            _LICENSE_NAMES[name][0],
            f"{title} copyright? gnu_verbatim {_CUSTOM_TERMS}|under:{name}* gpl_end?",
        )
        for name, title in _GNU_TITLES.items()
    ),
    LicenseRule("MPL-2.0", WEAK_COPYLEFT, f"mpl2_title {_CUSTOM_TERMS}|mpl_terms*"),
    LicenseRule("MPL-2.0", WEAK_COPYLEFT, f"{_HEADING} mpl_terms {_FOOTING}"),
    LicenseRule(
        "MPL-1.1",
        WEAK_COPYLEFT,
        f"mpl11_title {_CUSTOM_TERMS}|apache_compliance|apache_copy|all_rights*",
    ),
    LicenseRule("Artistic", WEAK_COPYLEFT, "artistic_preamble"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "cc0_waiver"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense_release public_domain?"),
    *(
        LicenseRule(name, category, f"{_HEADING} under:{name} {_FOOTING}")
        for name, (category, _) in _LICENSE_NAMES.items()
    ),
    LicenseRule("public-domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule(
        "unknown",
        UNKNOWN,
        "under:other|bsd_source|bsd_binary|mit_notice|apache_compliance|gnu_verbatim",
    ),
    LicenseRule("all-rights-reserved", PROPRIETARY, "copyright? all_rights"),
)
