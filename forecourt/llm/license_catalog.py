"""Sentence patterns and sequence rules used to identify licenses."""

from typing import NamedTuple

# A sentence is matched against the patterns only if it contains one of these keywords.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "commons",
    "advertising",
    "unencumbered",
    "under ",
    "gpl",
)

_GRANT = r"(?:under|governed by|covered by|subject to|license)(?: the| an?)?(?: terms of the)?"
_VERSION = r"(?:version |v ?)?"
_GNU_VERSION = (
    r"(?: license)?(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? ?"
    + _VERSION
)
_GNU_NAMES = {
    "AGPL": "affero general public license|agpl",
    "LGPL": "(?:lesser|library) general public license|lgpl",
    "GPL": "general public license|gpl",
    "GFDL": "free documentation license|g?fdl",
}
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _gnu_sentence_patterns() -> dict[str, str]:
    patterns = {}
    for family, name in _GNU_NAMES.items():
        grant = rf"{_GRANT} (?:gnu )?(?:{name})"
        patterns[f"GNU:{family}-$1"] = rf"{grant}{_GNU_VERSION}(\d\.\d)"
        patterns[f"GNU:{family}-$1.0"] = rf"{grant}{_GNU_VERSION}(\d)"
        patterns[f"GNU:{family}"] = rf"{grant}(?!{_GNU_VERSION}\d\b)"
    return patterns


def _creative_commons_sentence_patterns() -> dict[str, str]:
    patterns = {}
    for variant in _CC_CATEGORIES:
        elements = " ".join(_CC_ELEMENTS[element] for element in variant.split("-"))
        grant = rf"(?:{_GRANT} (?:cc|creative commons)|creativecommons org licenses) {elements}"
        any_element = "|".join(_CC_ELEMENTS.values())
        patterns[f"CC:{variant}-$1"] = rf"{grant}(?: license)? {_VERSION}(\d\.\d)"
        patterns[f"CC:{variant}"] = (
            rf"{grant}(?!(?: license)? (?:{any_element}|{_VERSION}\d\.\d)\b)"
        )
    return patterns


# Maps each sentence id to a regex over normalized text: lowercase, "licence" spelled "license", and
# punctuation collapsed to single spaces except for decimal points. $1 is the first capture group.
SENTENCE_PATTERNS = {
    "COPYRIGHT": r"copyright (?:c|\d{4})",
    "RIGHTS_RESERVED": "all rights reserved",
    "NO_COPYING": r"(?:no part|may not|must not) .{0,200}without .{0,40}permission",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}shall be included",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "ISC_NOTICE": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions? of source code must retain",
    "BSD_BINARY": "redistributions? in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "AS_IS": "is provided .{0,120}as is",
    "UNLICENSE": "free and unencumbered software",
    "PUBLIC_DOMAIN": "(?:released into|dedicated to|placed in|is in) the public domain",
    "NAMED:MIT": rf"{_GRANT} mit(?: style)? license|license mit|under mit|mit licensed",
    "NAMED:ISC": rf"{_GRANT} isc license|license isc",
    "NAMED:BSD-$1$2-Clause": rf"{_GRANT} (?:bsd ([234]) clause|([234]) clause bsd)",
    "NAMED:BSD": rf"{_GRANT} bsd(?: style)? license",
    "NAMED:Apache-$1": rf"{_GRANT} apache(?: software)?(?: license)? {_VERSION}(\d\.\d)",
    "NAMED:Apache-$1.0": rf"{_GRANT} apache(?: software)?(?: license)? {_VERSION}(\d)",
    "NAMED:Apache": rf"{_GRANT} apache(?: software)? license(?! {_VERSION}\d\b)",
    "NAMED:CC0-1.0": rf"{_GRANT} (?:cc0|creative commons (?:zero|cc0))|publicdomain zero",
    "RECIPROCAL:MPL-$1": rf"{_GRANT} (?:mozilla public license|mpl) {_VERSION}(\d\.\d)",
    "RECIPROCAL:EPL-$1": rf"{_GRANT} (?:eclipse public license|epl) {_VERSION}(\d\.\d)",
    **_gnu_sentence_patterns(),
    "OR_LATER": r"any later version|\d(?:\.\d)? or later|[a-z]*v\d(?:\.\d)? or later",
    **_creative_commons_sentence_patterns(),
}

# Matches a negated license grant. Overrides any other match in the same sentence.
DENIAL = r"(?:not|never|no longer|isn t) (?:be )?(?:licensed|released|distributed|available) under"
# Fallback for a grant of an unlisted license. Applies only if no known pattern matches.
UNKNOWN_GRANT = r"licensed under|under .{0,80}license"


class Rule(NamedTuple):
    """A license and the pattern of consecutive sentence ids that identifies it."""

    license: str
    category: str
    sequence: str


# Ordered from least to most restrictive.
CATEGORIES = ("none", "permissive", "copyleft", "unknown", "restricted", "proprietary")

_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"

# Rules are applied in order. Each sentence is consumed by the first rule that matches it.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING(?: PROSE)? BSD_ENDORSEMENT",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT"),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    Rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    Rule("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    Rule("0BSD", "permissive", "ISC_GRANT AS_IS"),
    Rule("Unlicense", "permissive", "UNLICENSE PUBLIC_DOMAIN"),
    Rule("$1-or-later", "copyleft", r"GNU:(\S+\d) OR_LATER"),
    Rule("$1-only", "copyleft", r"GNU:(\S+\d)"),
    Rule("$1", "copyleft", r"(?:GNU|RECIPROCAL):(\S+)"),
    *(
        Rule("CC-$1", category, rf"CC:({variant}(?:-\d\.\d)?)")
        for variant, category in _CC_CATEGORIES.items()
    ),
    Rule("$1", "permissive", r"NAMED:(\S+)"),
    Rule("Public-Domain", "permissive", "PUBLIC_DOMAIN"),
    Rule("Unknown", "unknown", r"\S+_GRANT"),
    Rule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED|NO_COPYING"),
)
# Consume a license's leading copyright lines so "all rights reserved" is not flagged as proprietary.
HEADER = "(?:COPYRIGHT (?:RIGHTS_RESERVED )?){0,8}"
