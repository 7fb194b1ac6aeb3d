"""The license notices here are synthetic test data using standard wording; none applies to this file."""

import random

import pytest

from millrace import SettingError
from millrace.llm.license_catalog import RULES, SENTENCE_PATTERNS, LicenseRule
from millrace.llm.licenses import scan_licenses
from millrace.llm.queries import document_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_values

BSD_2 = """/* Copyright (c) Somebody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
MIT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
APACHE_TERMS = """"License" shall mean the terms and conditions for use, reproduction, and distribution.
Each Contributor grants a worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license.
Each grants a no-charge, royalty-free, irrevocable (except as stated in this section) patent license."""

CASES = [
    (BSD_2, ["BSD-2-Clause", "All-Rights-Reserved"]),
    (BSD_2 + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause", "All-Rights-Reserved"]),
    (MIT + MIT_NOTICE_CLAUSE + WARRANTY_DISCLAIMER, ["MIT"]),
    (MIT + WARRANTY_DISCLAIMER, ["MIT-0"]),
    (MIT_NOTICE_CLAUSE + MIT, []),
    ("LICENCED UNDER\nthe gnu GPLv3", ["GPL-3.0"]),
    (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or any later version.",
        ["GPL-2.0"],
    ),
    ("Distributed under the GNU Lesser General Public License, version 3.", ["LGPL"]),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    (
        "Released under the MIT License. Pictures are licensed under CC BY-NC-SA 4.0.",
        ["CC-BY-NC-SA", "MIT"],
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        ["CC-BY-SA"],
    ),
    ("This is not licensed under the MIT License.", []),
    (
        "This is never licensed under the GPL. It isn't currently available under CC BY.",
        [],
    ),
    ("Licensed under the MIT License, not the GPL.", ["MIT"]),
    ("Dual licensed under either the MIT License or the GPL v2.", ["GPL-2.0", "MIT"]),
    (
        "The lab is governed by a board of MIT professors. It is provided under MIT supervision.",
        [],
    ),
    ("This project is MIT licensed.", ["MIT"]),
    ("Name: mill\nLicense: MIT\nAuthor: nobody", ["MIT"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]),
    (APACHE_TERMS, ["Apache-2.0"]),
    (
        "You agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 License.",
        ["CC-BY"],
    ),
    ("She has a driving licence. It was released under pressure. MIT is a school.", []),
    (
        "word " * 300_000
        + "Released under the MIT License. Released under the MIT License.",
        ["MIT"],
    ),
    ("", []),
    (None, []),
]
STANDARD_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_detects_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(
        documents_from_texts(spark, *(text for text, _ in CASES))
    )
    assert collect_values(scanned_df, "licenses") == [licenses for _, licenses in CASES]
    assert_no_python_udfs(scanned_df)


def test_reports_first_license_with_kind_and_matched_sentences(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents_from_texts(spark, BSD_2, None))
    )
    assert collect_rows(
        scanned_df.select("license", "license_kind", "license_sentences")
    ) == [
        (
            "BSD-2-Clause",
            "permissive",
            ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"],
        ),
        (None, None, []),
    ]
    assert_conflicting_columns_preserved(scanned_df)


def test_rule_matching_agrees_with_reference_implementation(spark):
    def match_licenses(sentence_ids):
        remaining_ids, licenses = list(sentence_ids), []
        for rule in RULES:
            required_ids = rule.sentences.split()
            for start in range(len(remaining_ids)):
                if remaining_ids[start : start + len(required_ids)] == required_ids:
                    remaining_ids[start : start + len(required_ids)] = [None] * len(
                        required_ids
                    )
                    licenses += [] if rule.license in licenses else [rule.license]
        return licenses

    rng = random.Random(9)
    sentence_texts = {
        name: pattern
        for name, pattern in SENTENCE_PATTERNS.items()
        if pattern.replace(" ", "").isalnum()
    }
    sentence_texts |= {
        "as-is": WARRANTY_DISCLAIMER,
        "mit-keep-notice": MIT_NOTICE_CLAUSE,
        "mit-notice": "Licensed under the MIT licence",
    }
    rule_sequences = [
        rule.sentences.split()
        for rule in RULES
        if set(rule.sentences.split()) <= set(sentence_texts)
    ]
    sampled_sequences = (
        [name for sequence in rng.choices(rule_sequences, k=3) for name in sequence]
        for _ in range(200)
    )
    sequences = [
        [name for name in names if rng.random() < 0.8] for names in sampled_sequences
    ]
    docs_df = documents_from_texts(
        spark,
        *(
            ". Some words. ".join(sentence_texts[name].upper() for name in names)
            for names in sequences
        ),
    )
    assert collect_rows(
        scan_licenses(docs_df).select("license_sentences", "licenses")
    ) == [(s, match_licenses(s)) for s in sequences]


def test_supports_custom_catalog(spark):
    docs_df = documents_from_texts(spark, "Use it at home. Never sell it!")
    patterns = {"home": "use it at home", "sale": "never sell"}
    scanned_df = scan_licenses(
        docs_df,
        sentences=patterns,
        rules=[LicenseRule("Home", "own", "home sale")],
        stems=[" it"],
    )
    assert collect_values(scanned_df, "license") == ["Home"]
    with pytest.raises(SettingError):
        scan_licenses(docs_df, sentences=patterns)


def test_custom_sentences_do_not_require_stems(spark):
    docs_df = documents_from_texts(spark, "Never sell it!")
    rules = [LicenseRule("Home", "own", "sale")]
    assert collect_values(
        scan_licenses(docs_df, sentences={"sale": "never sell"}, rules=rules), "license"
    ) == ["Home"]


def test_detects_notices_without_license_keyword(spark):
    expected = {
        "Content is available under CC BY-NC-SA 4.0 unless otherwise noted.": "CC-BY-NC-SA",
        "Published under CC BY-NC 4.0.": "CC-BY-NC",
        "This file is subject to the terms of the MPL 2.0.": "MPL-2.0",
        "Released under the MIT License. Pictures are provided under CC BY-ND.": "CC-BY-ND",
        BSD_2
        + " * 3. No name may be used to endorse or promote products derived from this software.": "BSD-3-Clause",
    }
    assert collect_values(
        scan_licenses(documents_from_texts(spark, *expected)), "license"
    ) == list(expected.values())


def test_stem_prefilter_preserves_all_catalog_sentences(spark):
    verbs = (
        "Licensed",
        "Licenced",
        "Released",
        "Distributed",
        "Published",
        "Available",
        "Provided",
        "Modify it",
    )
    grants = [f"{verb}\n * under" for verb in verbs]
    grants += [
        "Governed by",
        "Subject to the terms of",
        "SPDX-License-Identifier:",
        "License:",
    ]
    license_names = [
        f"CC BY{terms}" for terms in ("", "-NC", "-ND", "-SA", "-NC-ND", "-NC-SA")
    ]
    license_names += "CC0 AGPL LGPL GPLv3 GPLv2 GPL MPL-2.0 EPL Apache-2.0 BSD-3-Clause BSD-2-Clause BSL-1 zlib ISC MIT".split()
    notices = [f"{grant} {name}" for grant in grants for name in license_names] + [
        "All rights reserved",
        "Is provided as is",
    ]
    notices += [
        pattern
        for pattern in SENTENCE_PATTERNS.values()
        if pattern.replace(" ", "").isalnum()
    ]
    notices += [
        "Copyright notice and this permission notice shall be included in all copies",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without",
        "Redistributions of source code must retain the copyright notice",
        "Redistributions in binary form must reproduce the copyright notice",
        "GNU Lesser General Public License, Version 2.1, February 1999",
        "Mozilla Public License Version 2.0",
    ]
    docs_df = documents_from_texts(spark, *notices)
    unfiltered_matches = collect_values(
        scan_licenses(docs_df, stems=[""]), "license_sentences"
    )
    assert all(unfiltered_matches) and {
        name for matches in unfiltered_matches for name in matches
    } == set(SENTENCE_PATTERNS)
    assert (
        collect_values(scan_licenses(docs_df), "license_sentences")
        == unfiltered_matches
    )


def test_job_detects_license_notices_in_corpus(spark, corpus):
    licenses_by_doc = dict(
        collect_rows(
            document_licenses(spark, corpus.folder).select("doc_id", "licenses")
        )
    )
    for row in corpus["documents"]:
        assert licenses_by_doc[row["doc_id"]] == [
            name for notice, name in STANDARD_NOTICES.items() if notice in row["text"]
        ]
    assert any(licenses_by_doc.values())


def test_distinguishes_licenses_differing_by_one_clause_or_term(spark):
    # These synthetic notices are built from abridged sentences of the real licenses.
    expected = {
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
        "Released under a Creative Commons Attribution-NonCommercial-NoDerivatives licence.": [
            "CC-BY-NC-ND"
        ],
        "Redistribution and use in source and binary forms, with or without modification, are permitted. "
        "1. Redistributions of source code must retain the above copyright notice. "
        "2. Redistributions in binary form must reproduce the above copyright notice. "
        "3. All advertising materials mentioning features or use of this software must display our name. "
        "4. No name may be used to endorse or promote products derived from this software without permission.": [
            "BSD-4-Clause"
        ],
        "Permission is granted to anyone to use this software for any purpose. "
        "1. The origin of this software must not be misrepresented. "
        "2. Altered source versions must be plainly marked as such, and must not be misrepresented.": [
            "Zlib"
        ],
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy. "
        "The copyright notices in the Software and this entire statement must be included.": [
            "BSL-1.0"
        ],
        "SPDX-License-Identifier: BSL-1.0": ["BSL-1.0"],
        "Licensed under BSL 1.1.": [],
    }
    scanned_df = scan_licenses(documents_from_texts(spark, *expected)).select(
        "text", "licenses"
    )
    assert dict(map(tuple, scanned_df.collect())) == expected
