import hashlib
import textwrap

from tests.comparing import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_no_python_in_plan,
    create_documents_df,
    physical_plan,
    generate_words,
    with_extra_columns,
)
from tremorlake.llm import queries
from tremorlake.llm.license_texts import FULL_TEXTS, HEADERS
from tremorlake.llm.licenses import (
    load_builtin_licenses,
    read_license_texts,
    scan_licenses,
)
from tremorlake.session import create_local_dataframe

MIT = "\n\n".join(FULL_TEXTS["MIT"])
BSD = "\n".join(FULL_TEXTS["BSD-3-Clause"])


def format_as_comment(text, prefix):
    return textwrap.indent(textwrap.fill(text, 47), prefix)


def test_matching_ignores_formatting_and_spelling_but_not_wording(spark):
    british_mit = (
        MIT.replace("sublicense", "sub-licence")
        .replace("noninf", "NON-INF")
        .replace(" and ", " & ")
    )
    bulleted_bsd = (
        BSD.replace("1.", " *")
        .replace("2.", " (b)")
        .replace("3.", " -")
        .replace(" holder", "\nowner")
    )
    header = format_as_comment(HEADERS["MPL-2.0"].replace("https", "http"), "// ")
    # The copyright holders are fictional.
    cases = {
        MIT: ("MIT", ["MIT"]),
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Ann Other\r\n{british_mit}": (
            "MIT",
            ["MIT"],
        ),
        f"/* © Somebody\n * (C) 1999 Nobody\n{format_as_comment(MIT.upper(), ' * ')}\n */": (
            "MIT",
            ["MIT"],
        ),
        f"Copyright <year> <holder>\nAll rights reserved.\n{bulleted_bsd}": (
            "BSD-3-Clause",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        MIT.replace("free of charge", "for a fee"): (None, []),
        f"{MIT} It shall be used for good.": (None, []),
        f"{header}\n\nx = 1\n# SPDX-License-Identifier: GPL-3.0-or-later": (
            None,
            ["GPL-3.0-or-later", "MPL-2.0"],
        ),
        "\n".join([*generate_words(60_000, 1), "Licenced under CC BY-NC 4.0."]): (
            None,
            ["CC-BY-NC-4.0"],
        ),
        "This is not released under the MIT License.": (None, []),
    }
    scanned_df = scan_licenses(
        with_extra_columns(create_documents_df(spark, cases), "digest", "found"),
        load_builtin_licenses(spark),
    )
    assert_no_python_in_plan(scanned_df)
    assert "BroadcastHashJoin" in physical_plan(scanned_df)
    assert collect_rows(scanned_df, "doc_id", "license_id", "licenses") == [
        (n, *case) for n, case in enumerate(cases.values())
    ]


def test_handles_edge_case_rows_and_custom_license_files(spark, tmp_path):
    for name, text in {
        "B.txt": "Use it\nat will.",
        "A-1.0": "USE IT AT WILL",
        "Blank.txt": "--",
    }.items():
        (tmp_path / name).write_text(text)
    known_licenses = read_license_texts(spark, str(tmp_path))
    empty_digest = hashlib.sha256().hexdigest()
    rows = [(1, None), (2, ""), (None, "use it at will"), (None, "use it at will")]
    assert collect_rows(
        scan_licenses(
            create_local_dataframe(spark, rows, "doc_id bigint, text string"),
            known_licenses,
        )
    ) == [
        (None, hashlib.sha256(b"useitatwil").hexdigest(), "A-1.0", ["A-1.0"]),
        (1, empty_digest, None, []),
        (2, empty_digest, None, []),
    ]
    assert (
        collect_rows(
            scan_licenses(
                create_local_dataframe(spark, [], DOCUMENT_SCHEMA), known_licenses
            )
        )
        == []
    )


def test_query_detects_standalone_license_notices(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, [name for line, name in notices.items() if line in text.split("\n")])
        for doc_id, text in rows
    ]
    assert any(names for _, names in expected)
    assert (
        collect_rows(queries.license_scan(spark, data_dir), "doc_id", "licenses")
        == expected
    )
