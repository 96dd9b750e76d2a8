"""Tests for license detection."""

from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    run_sql_on_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from tickloom.llm.licenses import scan_licenses

MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")


def collect_license_matches(spark, texts, *templates):
    matches_by_doc = collect_by_id(
        scan_licenses(create_documents_df(spark, texts), *templates), "licenses"
    )
    return [
        [
            (match.label, match.start, round(match.score, 2))
            for match in matches_by_doc[doc_id]
        ]
        for doc_id in range(len(texts))
    ]


def test_detects_every_template_at_correct_offset(spark):
    matches_by_doc = collect_license_matches(
        spark,
        [
            f"{generate_text(1, 7)}\n{template.text.upper()} {generate_text(2)}"
            for template in TEMPLATES
        ],
    )
    assert [
        template
        for template, matches in zip(TEMPLATES, matches_by_doc, strict=True)
        if (template.label, 7, 1) not in matches
    ] == []


def test_edited_notice_matches_only_if_key_phrases_are_present(spark):
    reworded = MIT_NOTICE.replace("any person obtaining", "any party getting")
    truncated = MIT_NOTICE.removeprefix("Permission ")
    missing_key_phrase = MIT_NOTICE.replace("free of charge", "for a fee")
    assert collect_license_matches(
        spark, [reworded, truncated, missing_key_phrase]
    ) == [[("mit", 0, 0.92)], [("mit", 0, 0.96)], []]


def test_license_names_require_adjacent_words_in_order(spark):
    texts = [
        "license mit",
        "mit der license",
        "submit license",
        "mit licenseé",
        "mit mit-LICENSE, mit\nlicense",
    ]
    assert collect_license_matches(spark, texts) == [
        [],
        [],
        [],
        [],
        [("mit", 1, 1), ("mit", 3, 1)],
    ]


def test_custom_templates_allow_repeated_words_and_overlapping_matches(spark):
    assert collect_license_matches(
        spark, ["no no no"], [LicenseTemplate("own", "No, no")]
    ) == [[("own", 0, 1), ("own", 1, 1)]]


def test_scans_long_text_without_truncation(spark):
    (matches,) = collect_license_matches(
        spark, [generate_text(1, 200_000) + " apache license" * 20_000]
    )
    assert (len(matches), matches[-1]) == (20_000, ("apache", 239_998, 1))


def test_keeps_null_empty_and_duplicate_rows(spark):
    docs = spark.createDataFrame(
        [(1, None), (None, ""), (3, "?!"), (3, "?!")], "doc_id long, text string"
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs, "words votes n_words licenses")
    )
    assert [row[2:] for row in scanned_df.collect()] == [("mine", "mine", 0, [])] * 4
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql_without_python_udfs_or_shuffle(spark, data_root):
    report_df = queries.license_report(spark, str(data_root / "sf0.01"))
    expected = run_sql_on_documents(
        queries.duckdb_sql("common_license_names"), data_root / "sf0.01"
    )
    assert_same_rows(report_df.select(*expected.column_names), expected)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
