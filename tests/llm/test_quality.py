"""Tests for the quality ledger: metrics, policies and ablations."""

import pytest

from rankloom.llm import queries
from rankloom.llm.quality import (
    BASE,
    STANDARD,
    STRICT,
    Ledger,
    Policy,
    evaluate_rules,
    filter_by_policy,
)
from tests.brute_force import read_rows
from tests.llm.corpus import (
    get_physical_plan,
    random_text,
    run_corpus_sql,
    make_text_df,
    write_corpus,
)
from tests.support import assert_same_table, dataset_path, collect_sorted_rows

CLEAN_TEXT = random_text(1, 60)
# One clean text, then synthetic failures: too short; all caps; both; too many symbols.
TEXTS = [
    CLEAN_TEXT,
    random_text(1, 49),
    CLEAN_TEXT.upper(),
    random_text(1, 10).upper(),
    CLEAN_TEXT.replace(" ", "# "),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('quality')}/ledger"
    evaluate_rules(make_text_df(spark, enumerate(TEXTS))).store(path)
    return Ledger.read(spark, path)


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\na b c d\n \nÉ# <1>\u00a0x\r\n \na b c"
    row = evaluate_rules(make_text_df(spark, [(1, text)])).rows.drop("failures").first()
    assert row.asDict() == {
        "doc_id": 1,
        "n_words": 13,
        "word_chars": 18,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 11,
        "n_lines": 4,
        "n_letters": 13,
        "n_capitals": 1,
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus", "empty_corpus"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_corpus_sql(data_dir, queries.BASE_QUALITY_SQL)
    result = queries.quality_ledger(spark, data_dir)
    assert result.columns[:8] == [*expected.column_names, "kept"]
    assert_same_table(result.select(*expected.column_names), expected)
    assert result.filter("base_failed AND kept").isEmpty()


def test_policies_apply_to_stored_failure_bitmask(ledger):
    def get_passing_ids(policy):
        return [
            doc_id
            for doc_id, in collect_sorted_rows(
                ledger.apply(policy).filter("kept").select("doc_id")
            )
        ]

    assert "text" not in ledger.rows.columns
    assert (
        get_passing_ids(BASE),
        get_passing_ids(STANDARD),
        get_passing_ids(STRICT),
    ) == ([0, 2, 4], [0], [0])
    assert ledger.apply(STRICT).first().policy == "strict@1"
    expected_changes = [
        (False, False, 2, 59),
        (True, False, 2, 120),
        (True, True, 1, 60),
    ]
    assert collect_sorted_rows(ledger.compare(BASE, STANDARD)) == expected_changes
    with pytest.raises(ValueError, match="later@2 needs .*new_rule"):
        ledger.apply(Policy("later", 2, ("new_rule",)))


def test_ablations_count_rows_removed_by_each_rule_alone(ledger):
    rows = collect_sorted_rows(ledger.ablations(STANDARD))
    assert [row[0] for row in rows] == sorted(STANDARD.rules)
    assert [row for row in rows if row[1]] == [
        ("many_symbols", 1, 1, 60),
        ("mostly_capitals", 2, 1, 60),
        ("too_few_words", 2, 1, 49),
    ]


def test_job_writes_ablations_alongside_ledger(spark, ledger, tmp_path):
    corpus = write_corpus(tmp_path, documents=list(enumerate(TEXTS)))
    queries.quality_ledger(spark, corpus, f"{tmp_path}/ledger/")
    ablations_df = spark.read.parquet(f"{tmp_path}/ledger.ablations")
    assert collect_sorted_rows(ablations_df) == collect_sorted_rows(
        ledger.ablations(STANDARD)
    )
    assert collect_sorted_rows(
        Ledger.read(spark, f"{tmp_path}/ledger").rows
    ) == collect_sorted_rows(ledger.rows)


def test_filter_preserves_schema_and_runs_in_one_jvm_stage(odd_docs):
    filtered_df = filter_by_policy(odd_docs.coalesce(2))
    plan = get_physical_plan(filtered_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (None,),
        (4,),
        (17,),
        (18,),
        (19,),
        (19,),
    ]


def test_filter_decisions_agree_with_quality_labels(spark):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(dataset_path("sf0.01"), "labels")
    }
    rows = (
        queries.quality_ledger(spark, dataset_path("sf0.01"))
        .filter("n_words >= 50")
        .collect()
    )
    outcomes = [(labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels]
    assert (1, False) not in outcomes
    assert outcomes.count((0, True)) < 0.05 * outcomes.count((0, False))
