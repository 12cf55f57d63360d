import random
import re
import textwrap
from itertools import pairwise

import pytest

from phenoloom.llm.license_templates import COMMON_TEMPLATES, TEMPLATE_SCHEMA
from phenoloom.llm.licenses import read_templates, scan_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    count_row_occurrences,
    generate_text,
    with_clashing_columns,
)


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def brute_force_license_match(text, templates, threshold):
    matches = []
    for passage_bigrams in map(bigrams, [*text.split("\n"), *text.split("\n\n"), text]):
        scores = [
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in templates
        ]
        matches += [best for best in [min(scores)] if -best[0] >= threshold]
    return (
        (min(matches)[1], -min(matches)[0], sorted({name for _, name in matches}))
        if matches
        else (None, None, [])
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(table, threshold):
    rng = random.Random(0)
    templates = [
        (f"licence {i % 7}", generate_text(rng, rng.randrange(3, 20), vocabulary=4))
        for i in range(12)
    ]
    separators_per_doc = [rng.choices(["\n", "\n\n", ", "], k=3) for _ in range(200)]
    texts = [
        "".join(
            generate_text(rng, rng.randrange(9), vocabulary=4) + separator
            for separator in separators
        )
        for separators in separators_per_doc
    ]
    licenses_df = scan_licenses(
        table(DOCS_SCHEMA, list(enumerate(texts))),
        table(TEMPLATE_SCHEMA, templates),
        threshold,
    )
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    expected = [
        (doc_id, *brute_force_license_match(text, template_bigrams, threshold))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, licenses_df.collect())) == expected
    assert sum(row[1] is not None for row in expected) > 10


def test_common_notices_and_edge_cases(table):
    mit_text = next(text for name, text in COMMON_TEMPLATES if name == "MIT")
    header = textwrap.indent(
        textwrap.fill(" ".join(mit_text.split()).replace("person", "party")), "# "
    )
    rows = [
        (1, f"# Some name\r\n#\r\n{header}\n#\nprint('hello world')"),
        (
            2,
            f"{generate_text(random.Random(0), 200_000)}\nLICENSED under CC BY-NC 4.0.",
        ),
        (3, "Licensed under the Apache License, Version 2.0."),
        (3, "Licensed under the Apache License, Version 2.0."),
        (4, "She was released under the supervision of a doctor."),
        *((5, None), (6, ""), (7, "MIT"), (None, "All rights reserved")),
    ]
    templates = table(
        TEMPLATE_SCHEMA,
        [
            *COMMON_TEMPLATES,
            *COMMON_TEMPLATES,
            (None, "a b"),
            ("x", None),
            ("y", "MIT"),
        ],
    )
    assert count_row_occurrences(
        scan_licenses(with_clashing_columns(table(DOCS_SCHEMA, rows)), templates),
        "doc_id",
        "license",
    ) == {
        (1, "MIT"): 1,
        (2, "CC-BY-NC-4.0"): 1,
        (3, "Apache-2.0"): 2,
        (None, "LicenseRef-All-Rights-Reserved"): 1,
        **{(doc_id, None): 1 for doc_id in range(4, 8)},
    }


def test_detects_multi_paragraph_licenses_in_comments(table):
    license_texts = {
        name: text
        for name, text in sorted(
            COMMON_TEMPLATES, key=lambda template: len(template[1])
        )
    }
    code = generate_text(random.Random(0), 2000)

    def format_header(name, comment_prefix):
        return textwrap.indent(
            f"Copyright 2001 A Made-Up Name\n\n{license_texts[name]}",
            comment_prefix,
            lambda _: True,
        )

    cases = {
        f"/*\n{format_header('BSD-3-Clause', ' * ')}\n */\n{code}": ["BSD-3-Clause"],
        f"{code}\n{format_header('BSD-2-Clause', '  // ')}\n{code}": ["BSD-2-Clause"],
        f"{code} <!-- {license_texts['BSD-3-Clause']} -->\n{format_header('LGPL-2.1', '# ')}": [
            "BSD-3-Clause",
            "LGPL-2.1",
        ],
        f"{format_header('AGPL-3.0', '-- ')}\n\n{code}": ["AGPL-3.0"],
        f"{license_texts[None]}\n\n{code}": [],
        "# a remark\n" * 50_000 + "/* " * 50_000: [],
    }
    licenses_df = scan_licenses(
        table(DOCS_SCHEMA, list(enumerate(cases))),
        table(TEMPLATE_SCHEMA, COMMON_TEMPLATES),
    )
    assert [row.licenses for row in sorted(licenses_df.collect())] == list(
        cases.values()
    )


def test_reads_templates_from_directory(spark, tmp_path):
    # Synthetic license texts.
    (tmp_path / "Own-1.0+.txt").write_text("Do as\nyou please.")
    (tmp_path / "House rules").write_text("Ask first.")
    actual = count_row_occurrences(
        read_templates(spark, str(tmp_path)), "license", "text"
    )
    assert actual == {
        ("Own-1.0+", "Do as\nyou please."): 1,
        ("House rules", "Ask first."): 1,
    }


def test_empty_tables(table):
    assert (
        scan_licenses(
            table(DOCS_SCHEMA, []), table(TEMPLATE_SCHEMA, COMMON_TEMPLATES)
        ).count()
        == 0
    )
    assert scan_licenses(
        table(DOCS_SCHEMA, [(1, "a b")]), table(TEMPLATE_SCHEMA, [])
    ).first() == (1, None, None, [])
