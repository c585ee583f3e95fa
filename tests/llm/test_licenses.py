import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from fleetfuel.llm import queries
from fleetfuel.llm.license_rules import RULES
from fleetfuel.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from fleetfuel.llm.queries_sql import LICENSE_BASE_PHRASES
from tests.builders import values
from tests.llm.support import (
    collect_by_id,
    write_data_folder,
    make_document_table,
    documents,
    prose,
    run_sql_by_id,
)

BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms are permitted provided that this notice is kept
    in the materials provided with the distribution."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License,\n * Version 2.0", ["apache-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache-2.0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR LGPL-2.1+ AND MIT",
            ["gpl-2.0", "lgpl-2.1-or-later", "mit"],
        ),
        ("GPL-2.0+", ["gpl-2.0-or-later"]),
        ("GNU GPL 3.5", ["gpl"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License", ["agpl"]),
        (
            "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version",
            ["gpl-3.0-or-later"],
        ),
        ("GPLv3 or the Mozilla Public License, v. 2.0", ["gpl-3.0", "mpl-2.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa-4.0"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("https://creativecommons.org/licenses/by/3.0/", ["cc-by-3.0"]),
        (f"{BSD_LICENSE_TEXT} THIS SOFTWARE IS PROVIDED", ["bsd-2-clause"]),
        (
            f"{BSD_LICENSE_TEXT} No name may be used to endorse or promote products.",
            ["bsd-3-clause"],
        ),
        ("© 2020. Tous droits réservés.", ["copyright", "reserved"]),
        ("Distributed under the Frobnitz Community License", ["unknown-license"]),
        (
            "This is not licensed under the MIT license, and is not in the public domain.",
            [],
        ),
        ("Er kam mit Apache 2.0 and took artistic license at MIT.", []),
    ],
)
def test_reports_each_license_once_by_most_specific_rule(text, labels):
    [detections] = LicenseScanner(RULES)(pa.array([text]))["licenses"]
    assert [
        detection.label for detection in detections if not detection.is_base
    ] == labels


def test_resolve_overlaps_handles_priority_containment_and_ties():
    spans = {
        "strong": (2, 4, 90),
        "overlapped": (3, 9, 50),
        "first": (10, 14, 50),
        "twin": (10, 14, 50),
    }
    spans |= {"inside": (11, 13, 50), "sticks out": (13, 16, 50)}
    detections = [Detection(label, *span, False) for label, span in spans.items()] + [
        Detection("base", 2, 3, 1, True)
    ]
    assert [detection.label for detection in resolve_overlaps(detections, 20)] == [
        "base",
        "strong",
        "first",
        "sticks out",
    ]


@settings(
    max_examples=3,
    phases=[Phase.generate],
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@pytest.mark.parametrize("first", range(0, len(RULES), 60))
@given(data=st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 60]:
        simplified = (
            rule.pattern.replace("(?= v| [0-9])", "")
            .replace("[^ ]+", "x")
            .replace("{1,110}", "")
        )
        assert set(data.draw(st.from_regex(simplified, fullmatch=True)).split()) & set(
            rule.keywords.split()
        ), rule


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "MIT license"),
        (None, "MIT license"),
        (3, ["cc by"] * 30_000),
    ]
    scanned_df = scan_licenses(documents(spark, rows, ["licenses", "n_words"]))
    assert values(
        scanned_df, "doc_id", "n_words", "size(licenses)", "license_score"
    ) == [
        *[(None, 2, 1, 0.75)] * 2,
        *((doc_id, 0, 0, 0) for doc_id in (1, 2)),
        (3, 60_000, 60_000, 0.75),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_base_labels_match_sql_and_are_subset_of_labels(
    spark, corpus_table, tmp_path
):
    texts = [
        None,
        "cc cc by by",
        "CC-BY é all\nrights\treserved",
        "acc by",
        "cc byé",
        "not released under CC BY",
    ]
    texts += [
        "GNU Lesser General Public License",
        prose(1, 50_000) + ["all rights reserved"],
    ]
    corpus = corpus_table("documents")
    table = pa.concat_tables(
        [corpus, make_document_table(enumerate(texts, 10**6)).cast(corpus.schema)]
    )
    actual = collect_by_id(
        queries.license_findings(spark, write_data_folder(tmp_path, documents=table))
    )
    for row in actual.values():
        labels = set(row.pop("labels").split(",")) - {""}
        assert labels >= set(row["base_labels"].split(",")) - {""}
        assert (row.pop("score") > 0) == bool(labels)
    assert actual == run_sql_by_id(LICENSE_BASE_PHRASES, documents=table)


def test_scan_matches_brute_force(spark, corpus_table):
    texts = [
        text
        for text in corpus_table("documents")["text"].to_pylist()
        if len(text) < 1500
    ]
    expected = []
    patterns = [
        (rule, re.compile(f" (?:{rule.pattern})(?= )".encode())) for rule in RULES
    ]
    for text in texts:
        normalized = b" ".join(
            [b"", *re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()), b""]
        )
        matches = [
            (rule, set(range(*match.span())))
            for rule, pattern in patterns
            for match in pattern.finditer(normalized)
        ]
        accepted = []
        for rule, span in sorted(
            matches, key=lambda match: (-match[0].priority, -len(match[1]))
        ):
            overlaps = [
                (other, other_span)
                for other, other_span in accepted
                if other_span & span and not other.is_base
            ]
            if rule.is_base or not any(
                other.priority > rule.priority or span <= other_span
                for other, other_span in overlaps
            ):
                accepted.append((rule, span))
        expected.append(sorted(rule.label for rule, _ in accepted if rule.label))
    assert sum(map(bool, expected)) > 10
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    assert values(scanned_df, "doc_id", "array_sort(licenses.label)") == list(
        enumerate(expected)
    )
