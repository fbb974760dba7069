"""Test license detection on notices, line-wrapped license texts and prose that only mentions licenses."""

import random
import re
from pathlib import Path

import pytest
import regex

from quaybook.llm import jobs
from quaybook.llm.corpus import read_documents
from quaybook.llm.license_rules import (
    CUE_KEYWORDS,
    NORMALISATION_STEPS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from quaybook.llm.licenses import MAX_GAP, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, assert_rows_equal
from tests.support import values

# The copyright holder and year in these notices are fictitious.
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Holder. All rights reserved.\n\n"
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from\n *    this software.\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all\n# copies."
GNU_NOTICE_TEMPLATE = """you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "all-rights-reserved",
}
CASES = {
    **{f"no full stop\n{notice}\nMore.": [name] for notice, name in NOTICES.items()},
    COPYRIGHT_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    COPYRIGHT_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["unknown"],
    BSD_SOURCE_CLAUSE + "Prose. " * 9 + BSD_BINARY_CLAUSE: ["unknown"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_GRANT: ["MIT-0"],
    GNU_NOTICE_TEMPLATE.format("", "2"): ["GPL-2.0"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1"],
    "// SPDX-License-Identifier: BSD-3-Clause\nint main": ["BSD-3-Clause"],
    "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
    "RELEASED  UNDER THE GPLv3 LICENCE": ["GPL-3.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under terms of our own.": ["unknown"],
    "This is not licensed under the MIT License.": [],
    "SPDX-License-Identifier: Apache-2.0 AND GPL-2.0-only": ["Apache-2.0", "GPL-2.0"],
    "SPDX-License-Identifier: (GPL-3.0-or-later OR MIT) AND Own-1.0\nif a or b:": [
        "GPL-3.0",
        "MIT",
        "unknown",
    ],
    "It is licensed under the MIT License and the GNU General Public License, version 3.": [
        "GPL-3.0",
        "MIT",
    ],
    "Available under either MIT, Apache-2.0 or CC BY-NC 4.0.": [
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "This may not be distributed under the MIT License.": [],
    "This isn't licensed under the MIT License or the GPL.": [],
    "It is not licensed under MIT but under the AGPL.": ["AGPL-3.0"],
    "This work has not been released into the public domain.": [],
    "This work has been released into the public domain.": ["public-domain"],
    "The study was published under MIT supervision.": [],
    "Licensed under the MIT License. Copyright 2020 X. All rights reserved.": ["MIT"],
    "Licensed under the MIT License. All rights reserved.": [
        "MIT",
        "all-rights-reserved",
    ],
    "Name: x\nLicense: GPL-3.0\nSize: 1": ["GPL-3.0"],
    "We talked about the MIT License under the bridge.": [],
    f"{EDGE_CASE_ROWS[-1][1]} Released under the MIT License": ["MIT"],
}

# Full license texts shipped with Debian, keyed by file name.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name
        for name in "Apache-2.0 Artistic CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "BSD": "BSD-3-Clause",
}


def reference_sentence_ids(text: str) -> list[str | None]:
    """Return the pattern IDs matched by each sentence in order, with None for an unmatched sentence."""
    sentence_ids = []
    for sentence in re.split(r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n", text.lower()):
        ids_by_offset = {}
        if any(cue in sentence for cue in CUE_KEYWORDS):
            for pattern, replacement in NORMALISATION_STEPS:
                sentence = regex.sub(
                    pattern, re.sub(r"\$(\d)", r"\\g<\1>", replacement), sentence
                )
            for name, pattern in SENTENCE_PATTERNS.items():
                if match := re.search(rf"\b(?:{pattern})\b", sentence):
                    ids_by_offset.setdefault(match.start(), name)
        sentence_ids += [ids_by_offset[offset] for offset in sorted(ids_by_offset)] or [
            None
        ]
    return sentence_ids


def reference_match_end(
    sentence_ids: list, start: int, rule: LicenseRule
) -> int | None:
    """Match the rule against the sentences from ``start`` and return the exclusive end index, or None on a mismatch."""
    end = start
    for step in rule.sentences.split():
        while True:
            cursor = end
            for alternatives in step.rstrip("?*").split("+"):
                max_gap = (
                    0
                    if cursor == start
                    else len(sentence_ids) if step.endswith("*") else MAX_GAP
                )
                lookahead = [
                    *enumerate(sentence_ids[cursor : cursor + max_gap + 1], cursor + 1)
                ]
                cursor, name = next(
                    ((pos, name) for pos, name in lookahead if name is not None),
                    (None, None),
                )
                if name not in alternatives.split("|"):
                    cursor = None
                    break
            if cursor is None and step[-1] not in "?*":
                return None
            end = cursor or end
            if cursor is None or not step.endswith("*"):
                break
    return end


def plain_licenses(text: str) -> list[str]:
    sentence_ids = reference_sentence_ids(text)
    licenses = set()
    for rule in LICENSE_RULES:
        for start in range(len(sentence_ids)):
            if end := reference_match_end(sentence_ids, start, rule):
                sentence_ids[start:end] = ["used"] * (end - start)
                licenses.add(rule.license)
    return sorted(licenses)


def test_matches_python_reference_on_generated_texts(spark):
    rng = random.Random(1)
    fragments = [
        *[*CASES][:-1],
        COPYRIGHT_HEADER,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        MIT_GRANT,
        MIT_NOTICE,
        *["Prose."] * 20,
    ]
    texts = [
        rng.choice([" ", "\n", "\n\n"]).join(
            rng.choices(fragments, k=rng.randint(1, 7))
        )
        for _ in range(400)
    ]
    result_df = scan_licenses(make_corpus(spark, [*enumerate(texts)])).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(result_df, [*enumerate(map(plain_licenses, texts))])


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.exists(), reason="this system keeps no licence texts"
)
def test_full_text_matches_one_license_without_masking_others(spark):
    texts = [
        (SYSTEM_LICENSES_DIR / filename).read_text() for filename in FULL_TEXT_LICENSES
    ]
    texts += [
        f"{text}\n\nThe pictures are licensed under CC BY-NC 4.0." for text in texts
    ]
    expected = [
        sorted([name, *extra_licenses])
        for extra_licenses in ([], ["CC-BY-NC-4.0"])
        for name in FULL_TEXT_LICENSES.values()
    ]
    assert_rows_equal(
        scan_licenses(make_corpus(spark, [*enumerate(texts)])).select(
            "doc_id", "licenses"
        ),
        [*enumerate(expected)],
    )


def test_rule_order_breaks_ties_between_equally_strict_licenses(spark):
    rows = [
        (1, "Licensed under MIT or Apache 2.0."),
        (2, "Licensed under Apache 2.0 or MIT."),
    ]
    assert (
        values(scan_licenses(make_corpus(spark, rows)), "license") == ["Apache-2.0"] * 2
    )


def test_known_notices_and_edge_cases(spark):
    result_df = scan_licenses(
        make_corpus(spark, [*enumerate(CASES), *EDGE_CASE_ROWS])
    ).select("doc_id", "licenses")
    assert_rows_equal(
        result_df,
        [*enumerate(CASES.values()), *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)],
    )


def test_strictest_license_takes_precedence(spark):
    rows = [
        (1, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
        (2, None),
    ]
    assert values(scan_licenses(make_corpus(spark, rows))) == [
        (
            1,
            ["CC-BY-NC-4.0", "MIT"],
            "CC-BY-NC-4.0",
            "restricted",
            ["under:MIT", "under:CC-BY-NC-4.0"],
        ),
        (2, [], None, None, []),
    ]


def test_job_detects_exactly_the_notices_in_sample_documents(spark, data_folder):
    folder = data_folder / "sf0.01"
    rows = values(read_documents(spark, folder), "doc_id", "text")
    result_df = jobs.license_scan(spark, folder)
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = [
        (doc_id, sorted(name for notice, name in NOTICES.items() if notice in text))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)


def test_every_sentence_pattern_contains_a_cue_keyword():
    assert all(
        any(cue in pattern for cue in CUE_KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )


def test_rejects_rule_with_unknown_sentence_id(spark):
    with pytest.raises(ValueError, match="missing"):
        scan_licenses(
            make_corpus(spark, []),
            [LicenseRule("Own", "permissive", "copyright missing")],
        )


def test_empty_table(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
