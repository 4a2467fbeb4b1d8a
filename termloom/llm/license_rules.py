"""Sentence patterns for licence notices, and rules that map pattern sequences to licences.

Patterns match normalised sentences: lowercased, with "licence" spelt "license", and with everything
except letters, digits and the dots in version numbers collapsed to single spaces.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
PROPRIETARY, NON_COMMERCIAL, NO_DERIVATIVES, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = (
    CATEGORIES
)

# Prefilter: every known licence sentence contains one of these stems, so other sentences can skip matching.
LICENSE_KEYWORDS = (
    "licen|under|right|permi|warrant|redistribut|public|acknowledg|version"
)

_GRANT = (
    r"(?<!not )(?<!not be )(?<!no longer )(?:licensed|released|distributed|published|available|provided|modify it)"
    r" under (?:\S+ ){0,16}?|spdx license identifier (?:\S+ ){0,8}?"
)
_CREATIVE_COMMONS = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv[a-z]*)"
_SA = r"(?:sa|share ?alike)"


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a grant of the given licence, but not a mere mention of it."""
    return f"(?:{_GRANT})(?:{name_pattern})"


def _version_pattern(version: str) -> str:
    return rf"(?:version |v ?|[al]?gpl ?v?|public license ){version}(?![.0-9])"


# A sentence can match several patterns; their IDs are then emitted in this order.
SENTENCE_PATTERNS = {
    "mit_named": _grant_pattern("mit"),
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice (?:\\S+ ){0,4}shall be included",
    "isc_named": _grant_pattern("isc"),
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_two_named": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd_three_named": _grant_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "apache_named": _grant_pattern(
        r"apache (?:software )?(?:license )?(?:version |v ?)?2(?:\.0)?"
    ),
    "apache_copy": "you may obtain a copy of the license at",
    "mozilla_named": _grant_pattern(
        r"(?:mozilla public license|mpl) (?:version |v ?)?2(?:\.0)?"
    ),
    "mozilla_terms": "this source code form is subject to the terms of the mozilla public license",
    "agpl_named": _grant_pattern("affero general public license|agpl(?:v3)?"),
    "lgpl_named": _grant_pattern(
        r"(?:lesser|library) general public license|lgpl(?:v[0-9.]+)?"
    ),
    "gpl_named": _grant_pattern(
        "(?<!affero )(?<!lesser )(?<!library )general public license|gpl(?:v[23])?"
    ),
    "gfdl_named": r"under (?:the terms of )?the (?:gnu free documentation license|gfdl)",
    "version_two": _version_pattern(r"2(?:\.0)?"),
    "version_two_one": _version_pattern(r"2\.1"),
    "version_three": _version_pattern(r"3(?:\.0)?"),
    "or_later": "any later version|(?<=[0-9] )or later",
    "cc_by_nc_nd": _grant_pattern(f"{_CREATIVE_COMMONS} {_NC} {_ND}"),
    "cc_by_nc_sa": _grant_pattern(f"{_CREATIVE_COMMONS} {_NC} {_SA}"),
    "cc_by_nc": _grant_pattern(rf"{_CREATIVE_COMMONS} {_NC}(?! (?:{_ND}|{_SA})\b)"),
    "cc_by_nd": _grant_pattern(f"{_CREATIVE_COMMONS} {_ND}"),
    "cc_by_sa": _grant_pattern(f"{_CREATIVE_COMMONS} {_SA}"),
    "cc_by": _grant_pattern(rf"{_CREATIVE_COMMONS}(?! (?:{_NC}|{_ND}|{_SA})\b)"),
    "cc_three": rf"{_CREATIVE_COMMONS} (?:[a-z]+ ){{0,5}}3\.0",
    "cc_four": rf"{_CREATIVE_COMMONS} (?:[a-z]+ ){{0,5}}4\.0",
    "cc_zero": _grant_pattern("cc0|creative commons zero"),
    "unlicense_named": _grant_pattern("unlicense"),
    "unlicense_grant": "this is free and unencumbered software",
    "public_domain": "(?<!not )(?:released|dedicated|placed) (?:in|to|into) the public domain",
    "as_is": r"provided (?:\S+ ){0,8}?as is",
    "rights_reserved": "all rights reserved",
}


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence pattern IDs that identify it. A trailing ``?`` marks an ID as optional."""

    license: str
    category: str
    sentences: str


def _build_gnu_rules(
    name: str, grant_id: str, version_ids: dict[str, str]
) -> list[LicenseRule]:
    rules = []
    for version, version_id in version_ids.items():
        rules.append(
            LicenseRule(
                f"{name}-{version}-or-later",
                COPYLEFT,
                f"{grant_id} {version_id} or_later",
            )
        )
        rules.append(
            LicenseRule(f"{name}-{version}-only", COPYLEFT, f"{grant_id} {version_id}")
        )
    return [*rules, LicenseRule(name, COPYLEFT, grant_id)]


def _build_creative_commons_rules(name: str, category: str) -> list[LicenseRule]:
    grant_id = name.lower().replace("-", "_")
    version_ids = {"-4.0": " cc_four", "-3.0": " cc_three", "": ""}
    return [
        LicenseRule(name + suffix, category, grant_id + version_id)
        for suffix, version_id in version_ids.items()
    ]


# If several rules match, the first takes precedence and consumes the matched sentences.
RULES = [
    LicenseRule("MIT", PERMISSIVE, "mit_named? mit_grant mit_notice as_is?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_named"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant as_is"),
    LicenseRule("ISC", PERMISSIVE, "isc_named"),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd_three_named"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_two_named"),
    LicenseRule("Zlib", PERMISSIVE, "as_is zlib_grant"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache_named version_two? apache_copy?"),
    LicenseRule("MPL-2.0", COPYLEFT, "mozilla_named version_two?"),
    LicenseRule("MPL-2.0", COPYLEFT, "mozilla_terms version_two?"),
    *_build_gnu_rules("AGPL", "agpl_named", {"3.0": "version_three"}),
    *_build_gnu_rules(
        "LGPL",
        "lgpl_named",
        {"2.0": "version_two", "2.1": "version_two_one", "3.0": "version_three"},
    ),
    *_build_gnu_rules(
        "GPL", "gpl_named", {"2.0": "version_two", "3.0": "version_three"}
    ),
    LicenseRule("GFDL", COPYLEFT, "gfdl_named"),
    *_build_creative_commons_rules("CC-BY-NC-ND", NON_COMMERCIAL),
    *_build_creative_commons_rules("CC-BY-NC-SA", NON_COMMERCIAL),
    *_build_creative_commons_rules("CC-BY-NC", NON_COMMERCIAL),
    *_build_creative_commons_rules("CC-BY-ND", NO_DERIVATIVES),
    *_build_creative_commons_rules("CC-BY-SA", COPYLEFT),
    *_build_creative_commons_rules("CC-BY", PERMISSIVE),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "cc_zero public_domain?"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense_grant public_domain"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense_named"),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "rights_reserved"),
]

# Open licences often follow an "all rights reserved" copyright line, which is then matched as part of the licence.
PREAMBLE = "rights_reserved?"
