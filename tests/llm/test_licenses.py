import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from farelake.llm import licenses
from farelake.llm.license_templates import (
    DEFAULT_TEMPLATES,
    NOTICES,
    ALL_RIGHTS_RESERVED,
)
from farelake.llm.licenses import match_templates, scan_licenses
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import capture_skew_join_keys, get_skew_join_keys

# The copyright holders in these notices are fictional.
MIT_FILE = f"Copyright (c) 2020 Nobody Inc.\n\n{NOTICES['MIT']}"
BSD_FILE = (
    f"Copyright (c) 2020 Nobody Inc.\nAll rights reserved.\n\n{NOTICES['BSD-3-Clause']}"
)


def files(spark, rows):
    return local_frame(spark, rows, "path string, text string")


def test_cosine_similarity_matches_dense_tfidf_reference(spark):
    def generate_alphabetic_text(seed, num_words):
        return generate_text(seed, num_words, vocabulary=10).translate(
            str.maketrans("0123456789", "abcdefghij")
        )

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def idf(term):
        return math.log(
            (len(templates) + 2)
            / (1 + sum(term in count_terms(text) for _, text in templates))
        )

    def vectorize(text):
        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [
        (f"T{seed}", generate_alphabetic_text(seed, 5 + 3 * seed)) for seed in range(5)
    ]
    passages = dict(
        enumerate(
            generate_alphabetic_text(f"passage {seed}", 4 + seed) + " unknown"
            for seed in range(12)
        )
    )
    matches = match_templates(
        local_frame(spark, passages.items(), "id int, text string"), templates
    ).collect()
    assert len(matches) == len(passages)
    for row in matches:
        vector = vectorize(passages[row.id])
        cosines = {
            name: sum(w * vector.get(term, 0) for term, w in vectorize(text).items())
            for name, text in templates
        }
        assert (
            row.cosine == pytest.approx(max(cosines.values())) == cosines[row.license]
        )


def test_skew_join_splits_hot_notice_folder_and_ancestor_keys(spark, monkeypatch):
    skew_keys = capture_skew_join_keys(monkeypatch, licenses)
    skewed_df = spark.range(6000, numPartitions=4).selectExpr(
        "IF(id = 0, 'all/LICENSE', concat('all/', md5(string(id)), IF(id % 3 = 0, '', '/file'))) AS path",
        "IF(id % 2 = 0, 'Licensed under the MIT License.', '') AS text",
    )
    scanned_df = scan_licenses(skewed_df)
    # The folder join key has a randomly generated name.
    assert "id" in skew_keys and get_skew_join_keys(scanned_df)[1:] == ["ancestor"]
    origin_counts_df = scanned_df.filter("license = 'MIT'").groupBy("origin").count()
    assert dict(origin_counts_df.collect()) == {
        "license_file": 1,
        "header": 2999,
        "inherited": 3000,
    }


def test_detects_notices_anywhere_in_text_and_ignores_mentions(spark):
    commented_notice = "".join(
        f"# {line}\n" for line in NOTICES["LGPL-2.1"].splitlines()
    )
    expected = {
        f"{generate_text(1, 20_000)}\nReleased under the MIT License.": "MIT",
        f"This work is licensed under the GNU General Public License, version 3.\n{generate_text(2, 50)}": "GPL-3.0",
        "This work is licensed under the GNU General Public Licence, version 2.0.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This project is licensed under the terms of the MIT license.": "MIT",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": "CC-BY-SA-4.0",
        "All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Copyright 2020 Nobody Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "// SPDX-License-Identifier: BSD-2-Clause\nint main() {}": "BSD-2-Clause",
        f"# Copyright 2020 Nobody Inc.\n{commented_notice}import os": "LGPL-2.1",
        "# a comment on a licence\n" * 20_000: None,
        "She renewed her driving licence under the new rules.": None,
        "Licensed under the Frobnicator License.": None,
        "This work is licensed under the Frobnicator License.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result = scan_licenses(
        files(spark, [(f"file-{i}", text) for i, text in enumerate(expected)])
    )
    actual = {row.text: row.license for row in result.collect()}
    assert [actual[text] for text in expected] == list(expected.values())
    assert not uses_python_udf(result)


def test_detects_hard_wrapped_headers_in_any_layout(spark):
    def split_paragraphs(notice):
        return re.split(
            r"(?<=[.:]) (?=This program is d|Redistributions|Neither|TH|The above|Anyone)",
            notice,
        )

    code = textwrap.fill(generate_text(1, 1000), 78)
    rows = []
    for spdx, notice in NOTICES.items():
        notice = " ".join(notice.split())
        wrapped = textwrap.fill(notice, 78)
        wrapped_paragraphs = "\n\n".join(
            textwrap.fill(paragraph, 78) for paragraph in split_paragraphs(notice)
        )
        header = f"Copyright (c) 2020 Nobody Inc.\nAll rights reserved.\n\n{wrapped_paragraphs}"
        layouts = {
            "paragraph": f"{wrapped}\n\n{code}",
            "paragraphs": f"{header}\n\n{code}",
            "windows": f"{header}\n\n{code}".replace("\n", "\r\n"),
            "docstring": f'"""{header}"""\n{code}',
            "block": f"/*\n{textwrap.indent(header, '   ')}\n*/\n{code}",
            "no blank line": f"{code}\n{wrapped}\n{code}",
            "double spaced": wrapped.replace("\n", "\n\n"),
        }
        rows += [(f"{spdx}/{layout}", text) for layout, text in layouts.items()]
    result = scan_licenses(files(spark, rows)).collect()
    assert {row.path: row.license for row in result} == {
        path: path.partition("/")[0] for path, _ in rows
    }
    assert min(row.cosine for row in result) > 0.9


def test_matches_header_with_numbered_clauses_and_custom_line_as_one_notice(spark):
    # The copyright holder is fictional.
    holder = "\nNobody Institute for Imaginary Taxi Research, Nowhere Campus, Building Nine\n"
    notice = " ".join(NOTICES["BSD-3-Clause"].split()).replace(
        " the copyright holder ", holder
    )
    for number, clause_start in enumerate(
        ["Redistributions of", "Redistributions in", "Neither"], 1
    ):
        notice = notice.replace(clause_start, f"\n\n{number}. {clause_start}")
    header = "\n".join(
        textwrap.fill(line, 78)
        for line in notice.replace("THIS", "\n\nTHIS").split("\n")
    )
    row = scan_licenses(
        files(
            spark,
            [
                (
                    "x.c",
                    f"/* All rights reserved.\n\n{header} */\n{generate_text(1, 500)}",
                )
            ],
        )
    ).first()
    assert row.license == "BSD-3-Clause" and row.cosine > 0.85


def test_single_word_matches_only_when_standalone_or_a_full_template(spark):
    expected = [
        ("a/README.md", "A tool.\n\n## Terms of use\n\nMIT\n", "MIT"),
        ("b/x.py", "# MIT\nimport os", "MIT"),
        ("c/LICENSE", "MIT\nHeld by Nobody Inc.", "MIT"),
        ("d/memo.txt", "Plans for next year\nConfidential\nBuy more cabs", "Internal"),
        ("e/story.txt", "Kaffee ohne Milch, fragte er. Mit. Und Zucker.", None),
        (
            "f/setup.py",
            "setup(name='cabs',\n    version='2.1',\n    zip_safe=False)",
            None,
        ),
    ]
    df = files(spark, [row[:2] for row in expected])
    result = scan_licenses(df, [*DEFAULT_TEMPLATES, ("Internal", "Confidential")])
    assert (
        sorted(map(tuple, result.select("path", "text", "license").collect()))
        == expected
    )


def test_every_template_matches_itself(spark):
    rows = [
        (f"{spdx}/{i}.py", f"# {' '.join(text.split())}")
        for i, (spdx, text) in enumerate(DEFAULT_TEMPLATES)
    ]
    actual = {
        row.path: (row.license, row.cosine)
        for row in scan_licenses(files(spark, rows)).collect()
    }
    assert actual == {path: (path.partition("/")[0], 1.0) for path, _ in rows}


def test_detects_license_file_by_title_alone(spark):
    title = "Creative Commons Legal Code\n\nCC0 1.0 Universal"
    rows = [
        ("LICENSE", MIT_FILE),
        ("data/LICENSE", f"{title}\n\n{generate_text(1, 200)}"),
        ("data/trips.csv", ""),
    ]
    actual = {
        row.path: row.license for row in scan_licenses(files(spark, rows)).collect()
    }
    assert actual == {
        "LICENSE": "MIT",
        "data/LICENSE": "CC0-1.0",
        "data/trips.csv": "CC0-1.0",
    }


@pytest.mark.parametrize("min_cosine", [0.2, 0.5, 1.0])
def test_scan_with_custom_templates_matches_exhaustive_scoring(spark, min_cosine):
    # These license terms and their perturbed copies are synthetic.
    templates = [
        ("Frei", "nutzung für alle zwecke frei"),
        ("Intern", "nur für den dienstgebrauch nur im haus"),
    ]
    rng = random.Random(1)
    texts = [text for _, text in templates]
    for _ in range(300):
        words = rng.choice(templates)[1].split()[rng.randrange(4) :][
            : rng.randrange(1, 8)
        ]
        texts.append(
            " ".join(
                words * rng.randrange(1, 5)
                + rng.choices("bcdefghijk", k=rng.randrange(12))
            )
        )
    matches = match_templates(
        local_frame(spark, enumerate(texts), "id int, text string"), templates
    ).collect()
    expected = {
        str(row.id): (row.license, row.cosine)
        for row in matches
        if row.cosine >= min_cosine
    }
    result = scan_licenses(
        files(spark, [(str(i), text) for i, text in enumerate(texts)]),
        templates,
        min_cosine,
    )
    assert 2 <= len(expected) < len(texts)
    assert {
        row.path: (row.license, row.cosine) for row in result.collect() if row.license
    } == expected


def test_files_inherit_from_nearest_recognized_license_file(spark):
    expected = [
        ("app/LICENSE", MIT_FILE, "MIT", "license_file", "app/LICENSE"),
        ("app/main.py", "code", "MIT", "inherited", "app/LICENSE"),
        ("app/main.py", "code", "MIT", "inherited", "app/LICENSE"),
        ("app/main.py", "SPDX-License-Identifier: ISC", "ISC", "header", "app/main.py"),
        ("/app//a/b/c/deep.py", None, "MIT", "inherited", "app/LICENSE"),
        ("app/a/LICENSE.md", "ask us", "MIT", "inherited", "app/LICENSE"),
        (
            "app/vendor/COPYING",
            BSD_FILE,
            "BSD-3-Clause",
            "license_file",
            "app/vendor/COPYING",
        ),
        (
            "app/vendor/LICENSE",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "license_file",
            "app/vendor/LICENSE",
        ),
        ("app/vendor/lib/x.c", "", "BSD-3-Clause", "inherited", "app/vendor/COPYING"),
        ("app/vendored/x.c", "code", "MIT", "inherited", "app/LICENSE"),
        ("application/x.c", "code", None, None, None),
        ("top.c", "code", None, None, None),
        (None, "code", None, None, None),
        (None, "MIT License", "MIT", "header", None),
    ]
    df = with_conflicting_columns(
        files(spark, [row[:2] for row in expected]), "folder", "own_key", "license"
    )
    result = scan_licenses(df).select(
        "path", "text", "license", "origin", "license_path", "folder"
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "mine") for row in expected
    )


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
