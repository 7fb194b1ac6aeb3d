"""Sentence patterns for licence scanning, and the rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

NONCOMMERCIAL = "noncommercial"
NO_DERIVATIVES = "no_derivatives"
COPYLEFT = "copyleft"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """A licence rule. ``sentences`` lists space-separated ids that must be consecutive among the matched sentences."""

    license: str
    kind: str
    sentences: str


# Prefilter: every match of SENTENCE_PATTERNS contains one of these stems, so sentences with none can be skipped.
# When adding a pattern or a _GRANT alternative, make sure one of its mandatory words has a stem listed here.
LEGAL_STEMS = (
    *(
        "licen",
        "released",
        "distribut",
        "published",
        "available",
        "provided",
        "modify",
        "governed",
        "subject",
    ),
    *("right", "permission", "advertis", "endorse", "misrepres", "altered", "bound"),
)

# Verbs that grant a licence, and the filler words allowed between the verb and the licence name.
GRANT_VERBS = r"(?:licensed|released|distributed|published|available|provided|modify|governed|subject|bound)"
_GRANT = rf"\b{GRANT_VERBS} (?:(?:it )?under|(?<=governed )by|(?<=bound )by|(?<=subject )to(?= the terms))"
_FIELD = r"(?:\bspdx license identifier|\blicense field|^license)"
_NAME_PREFIX = r"(?: (?:the|an?|this|either|both|terms|and conditions|of|gnu)\b)*+"
# These names have other meanings (e.g. institutions), so they must end the sentence or precede a _NAME_END keyword.
_AMBIGUOUS_NAMES = ("zlib", "isc", "mit")
_NAME_END = r"(?=$| (?:licenses?|or|and|unless|see)\b)"
_GPL = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)"
_GPL_PUBLISHER_CLAUSE = r"(?: a?l?gpl)?(?: license)?(?: as published by the free software foundation)?(?: either)?"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"

# Patterns for licence names as they appear in one-sentence notices, after normalisation.
_LICENSE_NAMES = {
    "cc-by-nc-nd": _CC_BY + _NC + _ND,
    "cc-by-nc-sa": _CC_BY + _NC + _SA,
    "cc-by-nc": rf"{_CC_BY}{_NC}(?!(?:{_ND}|{_SA})\b)",
    "cc-by-nd": _CC_BY + _ND,
    "cc-by-sa": _CC_BY + _SA,
    "cc-by": rf"{_CC_BY}(?!(?:{_NC}|{_ND}|{_SA})\b)",
    "cc0": r"(?:cc0|creative commons zero)",
    "agpl": r"(?:affero general public license|agpl)",
    "lgpl": r"(?:(?:lesser|library) general public license|lgpl)",
    "gpl-3": rf"{_GPL}{_GPL_PUBLISHER_CLAUSE} 3",
    "gpl-2": rf"{_GPL}{_GPL_PUBLISHER_CLAUSE} 2",
    "gpl": rf"{_GPL}(?!{_GPL_PUBLISHER_CLAUSE} [23]\b)",
    "mpl-2": r"(?:mozilla public license|mpl) 2",
    "epl": r"(?:eclipse public license|epl)",
    "apache-2": r"apache(?: software)?(?: license)? 2",
    "bsd-3": r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd-2": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "boost": r"(?:boost software license|bsl 1(?! 1))",
    "zlib": r"zlib",
    "isc": r"isc",
    "mit": r"mit",
}


def _build_notice_pattern(license_id: str) -> str:
    """Build a regex for licence notices such as "licensed under the X", "License: X" and "is X licensed".

    Only known filler words and other licence names may appear between the verb and the name.
    """
    name = _LICENSE_NAMES[license_id]
    any_name = "|".join(_LICENSE_NAMES.values())
    name_in_list = rf"{_NAME_PREFIX}(?: (?:{any_name})(?: \d+| license| only| or later)*(?: or| and){_NAME_PREFIX})*? {name}\b"
    lookahead = _NAME_END if license_id in _AMBIGUOUS_NAMES else ""
    return rf"{_GRANT}{name_in_list}{lookahead}|{_FIELD}{name_in_list}|(?:^|\b(?:is|are) )(?:gnu )?{name}(?: \d+)* licensed$"


# Maps each sentence id to a regex over normalised text. All except the notices come from the licence texts.
SENTENCE_PATTERNS = {
    f"{license_id}-notice": _build_notice_pattern(license_id)
    for license_id in _LICENSE_NAMES
} | {
    "apache-2-title": r"apache license 2 january 2004",
    "apache-definition": r"license shall mean the terms and conditions for use reproduction and distribution",
    "apache-copyright-grant": r"worldwide non exclusive no charge royalty free irrevocable copyright license",
    "apache-patent-grant": r"no charge royalty free irrevocable except as stated in this section patent license",
    "agpl-title": r"gnu affero general public license 3 19 november 2007",
    "lgpl-title": r"gnu (?:lesser|library) general public license (?:3 29 june 2007|2 1 february 1999|2 june 1991)",
    "gpl-3-title": r"gnu general public license 3 29 june 2007",
    "gpl-2-title": r"gnu general public license 2 june 1991",
    "gnu-verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document",
    "gpl-3-preamble": r"the gnu general public license is a free copyleft license for software and other kinds",
    "gpl-2-preamble": r"gnu general public license is intended to guarantee your freedom to share and change free",
    "mpl-2-title": r"^mozilla public license 2(?:$| 1 definitions)",
    "mpl-grant": r"each contributor hereby grants you a world wide royalty free non exclusive license",
    "cc0-waiver": r"unconditionally waives abandons and surrenders all of affirmer s copyright and related rights",
    "rights-reserved": r"\ball rights reserved\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": r"copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-no-endorsement": r"be used to endorse or promote products derived from this software",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost-keep-notice": r"copyright notices in the software and this entire statement",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "as-is": r"\bis provided (?:by .{0,80})?as is\b",
}

# Order matters: the most restrictive licences come first, and a sequence precedes any shorter one it contains.
RULES = (
    LicenseRule("CC-BY-NC-ND", NONCOMMERCIAL, "cc-by-nc-nd-notice"),
    LicenseRule("CC-BY-NC-SA", NONCOMMERCIAL, "cc-by-nc-sa-notice"),
    LicenseRule("CC-BY-NC", NONCOMMERCIAL, "cc-by-nc-notice"),
    LicenseRule("CC-BY-ND", NO_DERIVATIVES, "cc-by-nd-notice"),
    LicenseRule("AGPL", COPYLEFT, "agpl-title"),
    LicenseRule("AGPL", COPYLEFT, "agpl-notice"),
    LicenseRule("GPL-3.0", COPYLEFT, "gpl-3-title"),
    LicenseRule("GPL-3.0", COPYLEFT, "gnu-verbatim gpl-3-preamble"),
    LicenseRule("GPL-3.0", COPYLEFT, "gpl-3-notice"),
    LicenseRule("GPL-2.0", COPYLEFT, "gpl-2-title"),
    LicenseRule("GPL-2.0", COPYLEFT, "gnu-verbatim gpl-2-preamble"),
    LicenseRule("GPL-2.0", COPYLEFT, "gpl-2-notice"),
    LicenseRule("GPL", COPYLEFT, "gpl-notice"),
    LicenseRule("CC-BY-SA", COPYLEFT, "cc-by-sa-notice"),
    LicenseRule("LGPL", COPYLEFT, "lgpl-title"),
    LicenseRule("LGPL", COPYLEFT, "lgpl-notice"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl-2-title mpl-grant"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl-2-notice"),
    LicenseRule("EPL", COPYLEFT, "epl-notice"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache-2-title"),
    LicenseRule(
        "Apache-2.0",
        PERMISSIVE,
        "apache-definition apache-copyright-grant apache-patent-grant",
    ),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache-2-notice"),
    LicenseRule("CC-BY", PERMISSIVE, "cc-by-notice"),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-no-endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd-grant bsd-source bsd-binary bsd-no-endorsement"
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd-3-notice"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd-grant bsd-source bsd-binary"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd-2-notice"),
    LicenseRule("MIT", PERMISSIVE, "mit-grant mit-keep-notice"),
    LicenseRule("MIT", PERMISSIVE, "mit-notice"),
    LicenseRule("ISC", PERMISSIVE, "isc-grant as-is"),
    LicenseRule("ISC", PERMISSIVE, "isc-notice"),
    LicenseRule("Zlib", PERMISSIVE, "zlib-grant zlib-origin zlib-altered"),
    LicenseRule("Zlib", PERMISSIVE, "zlib-notice"),
    LicenseRule("BSL-1.0", PERMISSIVE, "boost-grant boost-keep-notice"),
    LicenseRule("BSL-1.0", PERMISSIVE, "boost-notice"),
    LicenseRule("MIT-0", PERMISSIVE, "mit-grant as-is"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "cc0-waiver"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "cc0-notice"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense-grant"),
    # Open licences often include this phrase too, so it is the primary licence only when no other rule matches.
    LicenseRule("All-Rights-Reserved", RESERVED, "rights-reserved"),
)
