"""Known licence sentences, and the rules that identify a licence from a sequence of them.

Patterns are matched against normalised sentences: lowercase words with one space on either side,
the spelling "license", and version numbers without a prefix or a trailing ".0".
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence (SPDX id where available) and the consecutive sentence ids that identify it."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Prefilter: every known sentence contains one of these keywords, so the rest can be skipped.
LEGAL_KEYWORDS_PATTERN = (
    r"licen[sc]|copyright|©|rights|permission|redistribut|warrant|public\W+domain|commons|gpl|mpl\b"
    r"|\bcc(0|\W*by)"
)

# Prefix that distinguishes a licence grant from a mere mention of the licence name.
_GRANT_PATTERN = (
    r"((?<! not| never| longer| not be) (licensed|released|distributed|published|available|provided"
    r"|offered|shared|covered|governed|subject|modify it) (under|by|to)( \S+){0,10}?"
    r"| spdx license identifier( \S+){0,6}?|^( the| license)?)"
)

_GNU_FAMILIES = {
    "GPL": (r"(?<!lesser |library |affero )general public license", ("2.0", "3.0")),
    "LGPL": (r"(lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": (r"affero general public license", ("3.0",)),
}

_CC_TERMS = {
    "BY": "(by|attribution)",
    "NC": "(nc|non ?commercial)",
    "ND": r"(nd|no ?deriv\w+)",
    "SA": "(sa|share ?alike)",
}

_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


def _build_gnu_patterns() -> dict[str, str]:
    return {
        f"{family}-{version}": (
            rf"((gnu )?({name}|{family.lower()})( \p{{L}}+){{0,9}} {_version_pattern(version)}"
            rf"|{_version_pattern(version)} of the gnu {name})"
        )
        for family, (name, versions) in _GNU_FAMILIES.items()
        for version in versions
    }


def _build_cc_patterns() -> dict[str, tuple[str, str]]:
    return {
        f"CC-{variant}-{version}": (
            category,
            f"(cc|creative commons) {' '.join(map(_CC_TERMS.get, variant.split('-')))} "
            f"(license )?{_version_pattern(version)}",
        )
        for variant, category in _CC_CATEGORIES.items()
        for version in ("2.0", "3.0", "4.0")
    }


# Licences that a single sentence can grant by name.
_NAMED_LICENSES = {
    "Apache-2.0": ("permissive", r"apache (software )?(license )?2"),
    "MIT": ("permissive", r"(mit (style )?license|(?<!^ )mit(?= $| or | and ))"),
    "ISC": ("permissive", r"isc"),
    "BSD-2-Clause": ("permissive", r"(bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": ("permissive", r"(bsd 3 clause|3 clause bsd|(new|modified) bsd)"),
    "BSL-1.0": ("permissive", r"(boost software license|bsl) 1"),
    "Zlib": ("permissive", r"zlib(?= license | $)"),
    "MPL-2.0": ("copyleft", r"(mozilla public license|mpl) 2"),
    "EPL-2.0": ("copyleft", r"(eclipse public license|epl) 2"),
    "CC0-1.0": ("public_domain", r"(cc0|creative commons zero)"),
    "Unlicense": ("public_domain", r"unlicense"),
    **_build_cc_patterns(),
}

SENTENCE_PATTERNS = {
    **{
        name.lower(): f"{_GRANT_PATTERN} {pattern} "
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    **{
        name.lower(): f"{_GRANT_PATTERN} {pattern} "
        for name, pattern in _build_gnu_patterns().items()
    },
    "later-version": r" or (at your option )?(any )?later ",
    "mit-grant": r" permission is hereby granted free of charge to any person obtaining a copy ",
    "mit-notice": r" the above copyright notice and this permission notice shall be included ",
    "isc-grant": r" permission to use copy modify and (or )?distribute this software for any ",
    "isc-notice": r" the above copyright notice and this permission notice appear in all copies ",
    "bsd-grant": r" redistribution and use in source and binary forms ",
    "bsd-source": r" redistributions of source code must retain ",
    "bsd-binary": r" redistributions in binary form must reproduce ",
    "bsd-endorsement": r" to endorse or promote products derived .{0,60}written permission ",
    "apache-compliance": r" you may not use this file except in compliance with the license ",
    "unlicense-grant": r" free and unencumbered software released into the public domain ",
    "public-domain": r" (is (hereby )?(placed )?in|dedicated to) the public domain ",
    "no-warranty": r" without (any )?warrant(y|ies) | as is and any express or implied warranties ",
    "copyright": r" copyright (c |copyright )?\d{4} ",
    "rights-reserved": r" all rights reserved ",
}

_BSD_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")

# The first matching rule consumes its sentences, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("rights-reserved", *_BSD_CLAUSES, "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", ("rights-reserved", *_BSD_CLAUSES)),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-notice")),
    LicenseRule("0BSD", "permissive", ("isc-grant",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense-grant",)),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        ("rights-reserved", "apache-2.0", "apache-compliance"),
    ),
    *(
        LicenseRule(f"{gnu}-or-later", "copyleft", (gnu.lower(), "later-version"))
        for gnu in _build_gnu_patterns()
    ),
    *(
        LicenseRule(f"{gnu}-only", "copyleft", (gnu.lower(),))
        for gnu in _build_gnu_patterns()
    ),
    *(
        LicenseRule(name, category, (name.lower(),))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
