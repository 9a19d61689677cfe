import random

from pyspark.sql import functions as F

from grandstand.llm import plain_sql, queries
from grandstand.llm.quality_rules import (
    RuleEstimate,
    build_rule_cascade,
    estimate_rules,
    filter_quality,
    evaluate_quality,
    sample_documents,
)
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    physical_plan,
    to_sorted_rows,
)

WORDS = generate_prose(1, 120).split()

# Synthetic low-quality texts, keyed by the single rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS[:60] + WORDS[:20]),
    "many_symbols": " | ".join(WORDS),
    "repeated_lines": "\n".join(f"{word} {word}\nmenu\nback" for word in WORDS[:30]),
    "stuttering": " ".join(word for word in WORDS for _ in range(3)),
    "few_letters": " ".join(map(str, range(1000, 1050))),
    "mostly_capitals": " ".join(WORDS).upper(),
    "short_words": " ".join(random.Random(1).choices("abcdefghijk", k=60)),
    "long_words": " ".join(word * 9 for word in WORDS),
}


def test_each_rule_rejects_matching_low_quality_text(spark):
    input_df = create_documents_df(
        spark,
        make_document_rows([generate_prose(2, 200), None, *LOW_QUALITY_TEXTS.values()]),
    )
    evaluated_df = evaluate_quality(input_df.withColumn("rejected_by", F.lit(1)))
    assert [
        name for _, name in to_sorted_rows(evaluated_df.select("doc_id", "rejected_by"))
    ] == [
        None,
        "too_few_words",
        *LOW_QUALITY_TEXTS,
    ]
    assert_same_rows(filter_quality(input_df), input_df.filter("doc_id = 0"))
    assert "Python" not in physical_plan(evaluated_df)


def test_report_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    repetitive_texts = [
        rng.choice(" \n").join(rng.choices(["ab", "ab", "ba#"], k=n)) for n in range(70)
    ]
    whitespace_variants = [
        sep.join(WORDS) for sep in "\t\v\f\r\x1c\x85\xa0\u2003\u2028\u3000"
    ]
    corpus_dir = write_corpus(
        tmp_path,
        make_document_rows(
            [*LOW_QUALITY_TEXTS.values(), *repetitive_texts, *whitespace_variants]
        )
        + make_edge_case_rows(),
    )
    report = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_table(report, run_sql(corpus_dir, plain_sql.QUALITY_FILTER_SQL))


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    sample = sample_documents(spark.range(3000, numPartitions=1), 300)
    slow_id = F.length(
        F.sha2(F.repeat(F.col("id").cast("string"), 200_000), 512)
    ) * 0 + F.col("id")
    rules = {
        "slow": slow_id % 10 < 6,
        "idle": F.col("id") < 0,
        "keen": F.col("id") % 2 == 0,
    }
    estimates = {estimate.name: estimate for estimate in estimate_rules(sample, rules)}
    assert next(iter(estimates)) == "keen"
    assert 0.5 < estimates["slow"].rejected < 0.7 and estimates["idle"].rejected < 0.01
    assert estimates["slow"].nanoseconds > 3 * estimates["keen"].nanoseconds


def test_rule_cascade_short_circuits_on_first_rejection(spark):
    rules = {"divides": 10 / F.col("id") > 6, "is_zero": F.col("id") == 0}
    rule_order = [RuleEstimate("is_zero", 1, 1), RuleEstimate("divides", 1, 2)]
    result_df = spark.range(3).select("id", build_rule_cascade(rules, rule_order))
    assert to_sorted_rows(result_df) == [(0, "is_zero"), (1, "divides"), (2, None)]


def test_filter_agrees_with_quality_labels(spark, sample_site):
    labels = spark.read.parquet(f"{sample_site}/labels.parquet")
    evaluated_df = queries.quality_verdicts(spark, sample_site).filter(
        "NOT base_failed"
    )
    pass_rates_df = (
        evaluated_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
