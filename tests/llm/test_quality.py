"""Test quality metrics against a reference implementation, and filtering against labelled documents."""

import re
from collections import Counter

from quaybook.llm import jobs
from quaybook.llm.quality import Threshold, filter_by_quality, build_quality_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    assert_rows_equal,
    split_words,
)
from tests.support import values


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference(spark, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\n\n \n \na b\na b\r\n a b",
        "#*$%&|<>!",
        "w " * 50_000,
    ]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, extra)} {generate_text(1, 15)}"
        for extra in (29, 30)
    ] + [generate_text(3, 49), generate_text(3, 50)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = jobs.quality_rules(spark, tmp_path)
    assert_rows_equal(
        report_df.select(report_df.columns[:7]),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_report_lists_each_failed_rule(spark):
    valid_text = generate_text(1, 80)
    cases = {
        valid_text: [],
        None: ["too_short"],
        valid_text.replace(" the ", " | the "): ["symbols"],
        valid_text.replace(" the ", " "): ["few_stop_words"],
        valid_text.upper(): ["capitals"],
        valid_text.replace(" ", "\n"): ["short_lines"],
        valid_text + "\nsee more here" * 5: ["repeated_lines"],
        f"{valid_text} {'x' * 900}": ["word_length"],
        f"{valid_text} {valid_text}": ["repeated_phrases"],
    }
    documents_df = make_corpus(spark, list(enumerate(cases)))
    assert values(build_quality_report(documents_df), "doc_id", "failed_rules") == list(
        enumerate(cases.values())
    )
    assert (
        filter_by_quality(documents_df).collect()
        == documents_df.filter("doc_id = 0").collect()
    )


def test_bounds_are_inclusive_and_exact(spark):
    documents_df = make_corpus(
        spark,
        [
            (symbol_count, "w " * (10 - symbol_count) + "# " * symbol_count)
            for symbol_count in range(10)
        ],
    )
    thresholds = [Threshold("marks", "n_symbols", per="n_words", low=0.3, high=0.7)]
    assert values(filter_by_quality(documents_df, thresholds), "doc_id") == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_filter_decisions_agree_with_labels(spark, data_folder):
    folder = data_folder / "sf0.01"
    report_df = jobs.quality_rules(spark, folder)
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    labels = dict(
        values(spark.read.parquet(str(folder / "labels.parquet")), "doc_id", "quality")
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in report_df.collect()
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_table(spark):
    assert build_quality_report(make_corpus(spark, [])).collect() == []
