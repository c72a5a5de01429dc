import random

from riskloom.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents, generate_words, uses_python_udf


def test_join_finds_all_blocks_containing_a_template(spark):
    rng = random.Random(2)
    templates = {" ".join(generate_words(rng, n, 40)): f"t{n}" for n in range(3, 13)}
    docs = [
        (n, " ".join(generate_words(rng, rng.randrange(90), 60))) for n in range(150)
    ]
    expected = set()
    for doc_id, text in docs:
        words = text.split()
        for start in range(0, max(len(words) - 12, 1), 12):
            for template, label in templates.items():
                template_words = set(template.split())
                if 4 * (
                    overlap := len(template_words & set(words[start : start + 24]))
                ) >= 3 * len(template_words):
                    expected.add((doc_id, start, label, overlap / len(template_words)))
    scanned_df = scan_licenses(make_documents(spark, docs), templates, {}, 0.75)
    actual = [
        (row.doc_id, *match) for row in scanned_df.collect() for match in row.matches
    ]
    assert (
        sorted(actual) == sorted(expected)
        and len(actual) > 200
        and not uses_python_udf(scanned_df)
    )


def test_detects_notices_and_phrases_and_handles_edge_cases(spark):
    nc_label = "cc-by-nc"
    cases = [
        (1, "Released under the MIT License.", 5, [(1, "mit")], {"mit"}),
        (2, "# GNU General Public\n# License, version 3", 6, [], {"gpl-3"}),
        (3, "CC BY-NC, cc_by_nc écc by nc", 9, [(0, nc_label), (3, nc_label)], set()),
        (4, "released under the MİT license", 5, [], set()),
        (
            5,
            "x " * 100_000 + "All rights reserved",
            100_003,
            [],
            {"all-rights-reserved"},
        ),
        (6, "all " + "x " * 99 + "rights reserved", 102, [], set()),
        (7, None, 0, [], set()),
        (8, "", 0, [], set()),
        *[(None, "cc0 1.0 universal", 4, [], {"cc0"})] * 2,
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases])
    rows = sorted(scan_licenses(docs_df).collect(), key=lambda row: row.doc_id or 99)
    actual = [
        (row.n_words, row.places, {match.label for match in row.matches})
        for row in rows
    ]
    assert actual == [case[2:] for case in cases]
    assert scan_licenses(docs_df.limit(0)).isEmpty()
